"""Archive replicas and preference pairs; pages and chat turns are made up for the tests."""

import gzip
import os
import random

from palimpsest.llm import preferences, warc


def test_only_damaged_records_are_found(spark, tmp_path):
    pages = [(i, f"http://host/{i}", f"<p>{'text ' * (i % 40)}\r\n\r\n{i}</p>") for i in range(2500)] + [(None, None, None)]
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    schema = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame(pages, schema).coalesce(1), first)
    damaged = [(i, u, h.replace("</p>", "<xp>") if i in (3, 999, 2400) else h) for i, u, h in pages[:-1]]
    warc.write_archive(spark.createDataFrame(damaged, schema).coalesce(1), second)
    found = {(r["uri"], r["status"]) for r in warc.compare_replicas(spark, first, second).collect()}
    assert found == {(f"http://host/{i}", "changed") for i in (3, 999, 2400)} | {("about:blank", "missing")}
    assert warc.compare_replicas(spark, first, first).count() == 0
    name = next(n for n in os.listdir(first) if n.endswith(".gz"))
    data = gzip.open(os.path.join(first, name)).read()
    records = [data[a:b] for a, b, _ in warc.split_records(data)]
    assert b"".join(records) == data and all(r.startswith(b"WARC/1.0\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_damage_to_stored_files_is_located(spark, tmp_path):
    rng = random.Random(3)
    pages = [(i, f"http://host/{i}", "".join(rng.choices("abcdefgh ", k=3000))) for i in range(300)]
    first = str(tmp_path / "first")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), first)
    name = next(n for n in os.listdir(first) if n.endswith(".gz"))
    data = (tmp_path / "first" / name).read_bytes()
    places = [(begin, end) for begin, end, *_ in warc.stored_records(data)]
    assert len(places) == 300 and all(gzip.decompress(data[a:b]).startswith(b"WARC/1.0") for a, b in places)

    def differences(stored: bytes) -> set:
        folder = tmp_path / f"copy-{rng.random()}"
        folder.mkdir()
        (folder / name).write_bytes(stored)
        return {(r["place"], r["status"]) for r in warc.compare_replicas(spark, first, str(folder)).collect()}

    # The damage is made up for the test: a flipped byte, a lost record and a file that was cut off.
    flipped = bytearray(data)
    flipped[places[120][1] - 500] ^= 255
    assert differences(bytes(flipped)) == {(120, "damaged")}
    assert differences(data[: places[50][0]] + data[places[50][1] :]) == {(50, "missing")}
    assert differences(data[: places[297][1] - 100]) == {(297, "damaged"), (298, "missing"), (299, "missing")}


def test_order_and_empty_archives(spark, tmp_path):
    schema = "page_id long, url string, html string"
    pages = [(i, f"http://host/{i}", f"<p>{i}</p>") for i in range(40)]
    folders = {}
    for name, rows in (("first", pages), ("reversed", pages[::-1]), ("empty", [])):
        folders[name] = str(tmp_path / name)
        warc.write_archive(spark.createDataFrame(rows, schema).coalesce(1), folders[name])
    moved = warc.compare_replicas(spark, folders["first"], folders["reversed"]).collect()
    assert {(r["uri"], r["status"]) for r in moved} == {(uri, "moved") for _, uri, _ in pages} and len(moved) == 40
    assert {r["status"] for r in warc.compare_replicas(spark, folders["first"], folders["empty"]).collect()} == {"missing"}
    assert warc.compare_replicas(spark, folders["empty"], folders["empty"]).count() == 0


def test_unreadable_header_is_one_record():
    assert list(warc.split_records(b"no header at all")) == [(0, 16, None)]
    assert list(warc.split_records(b"")) == []


def test_pairs_share_one_prompt(spark):
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Go."), ("user", None)
    pairs = [
        (1, [ask, good], [ask, bad]), (2, [ask, good, more, good], [ask, good]), (3, [ask], [ask]),
        (4, None, [ask, bad]), (5, [], []), (6, [(None, "x"), good], [(None, "x"), bad]),
    ]
    turns = "array<struct<role: string, text: string>>"
    frame = spark.createDataFrame([(*p, "kept") for p in pairs], f"id int, chosen {turns}, rejected {turns}, prompt string")
    found = {r["id"]: r for r in preferences.format_preferences(frame).collect()}
    assert len(found) == 6
    assert found[1]["prompt"] == "<|im_start|>user\nHi?<|im_end|>\n"
    for number, chosen, rejected in pairs:
        for side, whole in (("chosen", chosen), ("rejected", rejected)):
            text = "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in whole or [])
            row = found[number]
            assert row["prompt"] + row[f"{side}_completion"] == text
            own = [row[f"{side}_completion"][s["begin"] : s["end"]] for s in row[f"{side}_trained"]]
            shared = row["prompt"].count("<|im_start|>")
            assert own == [f"{t}<|im_end|>\n" for r, t in (whole or [])[shared:] if r == "assistant"]
    assert found[3]["chosen_completion"] == found[3]["rejected_completion"] == ""
    assert preferences.format_preferences(frame.limit(0)).count() == 0
