"""Round trips, mixtures and held-out accuracy."""

import base64
import hashlib
import os
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylens.llm import jobs
from storylens.llm.language_id import predict_language, train_language_id
from storylens.llm.mixing import mix_sources, take_mixture
from storylens.llm.quality import score_quality, train_quality
from storylens.llm.site_style import Page, extract_main_text, main_text
from storylens.llm.tables import new_name
from storylens.llm.token_files import read_token_files, write_token_files
from storylens.llm.warc import read_warc, write_warc

ODD_TEXTS = ["", None, " ", "a  b\n\n\tc ", "é  ü", "A's don't... 12 3,4", "x\x1c y\x85 z  　 q", "<|endoftext|> hi",
             "日本語 テキスト", "\U0001f642 \U0001f642  \U0001f642", "a\r\nb", "word " * 50_000]


def test_token_files(spark, scratch, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = ["below zero", *ODD_TEXTS, " a <|endoftext|> b.<|endoftext|>"]
    rows = [(3 * i - 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string").repartition(3)
    folder = f"file://{scratch}/tokens"
    got = read_token_files(write_token_files(docs, folder, tokenizer), folder).collect()
    want, start = set(), 0
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.add((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    empty = write_token_files(docs.where(F.lit(False)), f"{folder}-none", tokenizer)
    assert not read_token_files(empty, f"{folder}-none").collect()


def test_warc_round_trip(spark, scratch):
    html = [None, "", "same", "same", "é" * 100_000, "\r\n\r\n0\r\n\r\nWARC/1.1\r\n", "<p>" * 60_000, "same", "long " * 20_000, "long " * 20_000]
    rows = [(i, f"http://h/{i} \n" if i % 3 else None, x) for i, x in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"file://{scratch}/warc"
    got = {int(r.id[10:-1]): r for r in read_warc(write_warc(pages, folder), folder).collect()}
    last = {x or "": i for i, x in enumerate(html)}
    assert len(got) == len(html)
    for i, x in enumerate(html):
        data = (x or "").encode()
        assert got[i].digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if last[x or ""] == i:
            assert (got[i].type, bytes(got[i].payload)) == ("response", data)
        else:
            assert (got[i].type, got[i].refers_to) == ("revisit", f"<urn:page:{last[x or '']}>")


def test_lost_segments_are_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "http://h/", "x" * 300_000)], "page_id long, url string, html string")
    folder = f"file://{scratch}/cut"
    archives = write_warc(pages, folder)
    import gzip

    path = os.path.join(scratch, "cut", archives.first().name)
    with gzip.open(path) as file:
        whole = file.read()
    parts = whole.split(b"WARC/1.1\r\n")
    with gzip.open(path, "wb") as file:
        file.write(b"WARC/1.1\r\n".join(parts[:3] + parts[4:]))
    with pytest.raises(Exception, match="segments are missing"):
        read_warc(archives, folder).collect()


def test_mixture_spends_each_budget(spark):
    sizes = {"a": [5, 0, 7, 7], "b": [1], "c": [100] * 20, None: [3, 4], "é": [50, 2], "z": [0]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mix_sources(docs).collect()
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weight, total = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(map(sum, sizes.values()))
    fixed = {}
    while True:                       # share again until no source exceeds its limit
        free = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 3 * sum(sizes[s])]
        if not over:
            break
        fixed |= {s: 3 * sum(sizes[s]) for s in over}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sum(sizes[r.source])
        assert r.target == pytest.approx(fixed.get(r.source, share * weight[r.source]))
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))
    mixed = take_mixture(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    assert not mix_sources(docs.where(F.lit(False))).collect()


def test_learned_models_on_held_out_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, root).collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.quality is not None}
    rows = [r for r in jobs.document_quality(spark, root).collect() if r.held_out and r.doc_id in marks]
    assert sum(r.predicted == marks[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_languages_with_short_texts_only(spark):
    # made-up languages: one has texts of one or two words only
    rows = [(i, ["zaz uzu", "uzaz", "zuz"][i % 3], "short") for i in range(40)] + [(100 + i, "mem lemel nelem " * 30, "long") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    assert {(r.doc_id < 100, r.lang_pred) for r in predict_language(docs, train_language_id(docs)).collect()} == {(True, "short"), (False, "long")}


def test_models_without_examples(spark):
    docs = spark.createDataFrame([(1, None, None, 5), (2, "", None, 6), (3, "12 !", None, 7), (3, "a b", None, 7), (None, "x" * 200_000, None, 8)],
                                 "doc_id long, text string, lang string, score int")
    assert {(r.lang_pred, r.score) for r in predict_language(docs, train_language_id(docs)).collect()} >= {("und", 0.0)}
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = score_quality(docs, model).collect()
    assert len(scored) == 5 and {r.score for r in scored} == {0.5}


# A made-up page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class=ad>Buy</div><main><article><header><h1>Big &amp; small</h1></header><p>One
 two<b> three</b><script>var a="</p>";</script></p><p>Four<br>five<aside>More</aside><form><p>Mail</p></form>
<section id="comments"><article><p>First!</p></article></section><p>Six &eacute;</article></main><div id="sidebar">x</div><footer>&copy;</footer>"""


def test_main_text(spark):
    assert main_text(Page(PAGE), set()) == "Big & small\nOne two three\nFour five\nSix é"
    # without marks, the tree of the site tells what recurs
    rows = [(i, f"http://Site.example/{i}", f"<div><p>Menu</p></div><section><p>News {i}</p><p>of day {i}</p></section>") for i in range(20)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://other.example/", "<p>" + "a " * 100_000), (53, "http://b.example", "<" * 50_000)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "News 7\nof day 7" and got[50] == got[51] == "" and len(got[52]) == 199_999 and len(got) == 24


@pytest.mark.parametrize("piece", ["<div>a", "<b class=q>a</i>", "<article>a", "<li>a</ul>"])
def test_pages_of_unclosed_tags(piece):
    started = time.process_time()
    page = Page(piece * 60_000)
    assert len(main_text(page, set())) >= 60_000 and len(page.parents) <= 60_000
    assert time.process_time() - started < 30          # comparing every tag with all open ones takes many minutes


def test_what_recurs_inside_articles(spark):
    page = "<article><h1>Title {0}</h1><p>News {0}</p><p>of day {0}</p><div class=x1><p>Read us daily</p></div></article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(20)]
    rows += [(100 + i, f"http://copies.example/{i}", page.format(1)) for i in range(20)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Title 7\nNews 7\nof day 7" and got[107] == "Title 1\nNews 1\nof day 1\nRead us daily"


@pytest.mark.parametrize("start,end", [("<form>", "</form>"), ("<div class='content with-sidebar'>", "</div>"),
                                       ("<main><div class='post has-comments'>", "</div></main>")])
def test_articles_in_marked_wrappers(start, end):
    rest = "<nav>Menu</nav><div id=comments><article class=comment><p>First of all comments!</p></article></div>"
    assert main_text(Page(f"<body>{start}<article><p>The news of today</p></article>{rest}{end}</body>"), set()) == "The news of today"
    assert main_text(Page(f"<body>{start}<p>{'news ' * 60}</p>{rest}{end}</body>"), set()) == ("news " * 60).strip()
    assert main_text(Page(f"<body><p>The news of today</p>{rest}</body>"), set()) == "The news of today"


def test_documents_with_columns_like_the_pipelines_own(spark):
    rows = [(i, "good words here " * 9, "web", i, i, i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score int, copies int, copies_ int")
    labels = spark.createDataFrame([(i, 1) for i in range(4)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality(docs, labels), new_name(docs, "score"))
    assert all(row.score == row.doc_id and 0 <= row.score_ <= 1 for row in scored.collect())
    taken = take_mixture(docs, [1]).collect()
    assert taken and all(row.copies == row.copies_ == row.doc_id for row in taken)
