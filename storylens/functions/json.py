"""Strictly typed access to JSON text, kept inside the JVM.

JSON is parsed once into a VARIANT with ``try_parse_json``; each member is
then typed from its stored JSON kind (``schema_of_variant``), so a quoted
number never passes as an integer and a fraction never passes as a count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant kinds of JSON numbers: integers that fit in 64 bits, decimals
# (fractions and integers beyond bigint) and doubles (exponent notation).
NUMBER_KIND = r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or null when it is not one valid JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array members: whatever follows the value then breaks the array or
    moves its last member. That member is a digest of the text, which the text
    cannot hold itself.
    """
    end = F.md5(text.cast("binary"))
    framed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))))
    whole = F.filter(framed, lambda v: (F.try_variant_get(v, "$[1]", "string") == end) & F.variant_get(v, "$[2]", "variant").isNull())
    return F.get(F.transform(whole, lambda v: F.variant_get(v, "$[0]", "variant")), F.lit(0))


def kind(v: Column, path: str | None = None) -> Column:
    """Variant kind of ``v`` (or of its member at ``path``), e.g. ``BIGINT``.

    Null when the member is absent; ``VOID`` for an explicit JSON null.
    """
    target = v if path is None else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_object_text(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and is a JSON object: a
    valid JSON text whose first non-blank character is '{' is an object.
    Cheaper than walking the parsed value's schema."""
    return F.coalesce(v.isNotNull() & text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def integer(v: Column, name: str) -> Column:
    """Member as bigint only when it is a JSON integer within bigint range."""
    return F.when(kind(v, f"$.{name}") == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint"))


def string(v: Column, name: str) -> Column:
    """Member as text only when it is a JSON string."""
    return F.when(kind(v, f"$.{name}") == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def integer_array(v: Column, name: str) -> Column:
    """Member as array<bigint> only when it is an array of JSON integers.

    An empty array counts; an array holding anything but integers within
    bigint range (a JSON null included) gives null.
    """
    k = kind(v, f"$.{name}")
    arr = F.try_variant_get(v, f"$.{name}", "array<bigint>")
    return F.when((k == "ARRAY<BIGINT>") & ~F.exists(arr, lambda x: x.isNull()), arr).when(
        (k == "ARRAY<VOID>") & (F.size(arr) == 0), arr)


def string_array(v: Column, name: str) -> Column:
    k = kind(v, f"$.{name}")
    return F.when(k.isin("ARRAY<STRING>"), F.try_variant_get(v, f"$.{name}", "array<string>"))


def number_array(v: Column, name: str) -> Column:
    """Member as array<double> when it is an array of JSON numbers."""
    k = kind(v, f"$.{name}")
    elem = F.regexp_extract(k, r"^ARRAY<(.*)>$", 1)
    return F.when(elem.rlike(NUMBER_KIND), F.try_variant_get(v, f"$.{name}", "array<double>"))


def lenient_integer(k: Column, as_long: Column, as_text: Column) -> Column:
    """Lenient integer of an event payload member, from its variant kind
    ``k`` and its values read as bigint and as text; null when not allowed.

    Absent is 0; a JSON number is truncated toward zero; a string of an
    optional '-' and ASCII digits is read as decimal; anything else (JSON
    null, booleans, other strings, arrays, objects, out-of-range numbers)
    gives null.
    """
    return (F.when(k.isNull(), F.lit(0).cast("bigint"))
            .when(k.rlike(NUMBER_KIND), as_long)
            .when((k == "STRING") & as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("bigint")))
