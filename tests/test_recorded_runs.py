"""Recorded collection runs, repeated by a plain loop."""

import json
import os

from storylens.functions.html import page_text
from storylens.plans.collect import API, live_collection
from storylens.sources.tables import load


def run_once(replies, run):
    """What a collector that stops asking at the first usable reply lands."""
    def ask(url):
        for attempt in (1, 2, 3):
            status, body = replies.get((run, url, attempt), (None, None))
            if status == 200:
                try:
                    return json.loads(body)
                except (ValueError, TypeError):
                    pass
        return None

    for item_id in (ask(f"{API}/topstories.json") or [])[:1000]:
        item = ask(f"{API}/item/{item_id}.json")
        if item and item.get("type") == "story" and item.get("url"):
            status, body = replies.get((run, item["url"], 1), (None, None))
            text = page_text(body)[:100_000] if status == 200 and body is not None else ""
            if text:
                yield run, item["id"], item.get("score"), text


def test_recorded_runs(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_dir, scale)
        replies = {(r.run_id, r.url, r.attempt): (r.http_status, r.body) for r in load(spark, root, "recorded_replies").collect()}
        runs = {run for run, _, _ in replies}
        expected = sorted((row for run in runs for row in run_once(replies, run)), key=repr)
        found = live_collection(spark, root)
        assert sorted(((r.run_id, r.id, r.score, r.text) for r in found.collect()), key=repr) == expected
        assert expected and {row[0] for row in expected} < runs      # one run never gets its feed
        assert found.where("scraped_at <> '2026-01-05T00:00:00' or text_length <> length(text)").count() == 0
