"""Secrets, benchmark passages, mixing, archives and the pipeline. Credentials here are made up."""

import math

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, mixing, warc
from eventide.llm.secrets import mask_secrets, masked, scan, secrets


def test_patterns():
    text = 'token = "abcd1234efgh" PASSWORD:short AKIAABCDEFGHIJKL ' + "0f" * 16
    assert [s[:3] for s in secrets(text) if s[1] != "literal"] == [
        (0, "assign", 21), (38, "access", 54), (55, "hex", 87)]


def test_constants_reach_sensitive_names():
    # Made-up credentials.
    text = "x = 'correct-horse-9'\ncolour = 'turquoise-blue'\ny = x\ndb_password = y\n"
    assert [text[a:b] for a, kind, b, _ in secrets(text) if kind == "literal"] == ["correct-horse-9"]
    assert masked(text) == text.replace("correct-horse-9", "[MASKED]")


@pytest.mark.parametrize("text,secret", [
    # Made-up credentials.
    *[(text, "zq-Horse-Battery") for text in (
        'api_key: str = "%s"',
        "const apiKey: string = '%s';",
        "apiKey?: string | null='%s'",
        'api_key:str="%s"',
        'db_pwd: Optional[dict[str, str]] = "%s"',
        'let api_key: &\'static str = "%s";',
        'var apiKey string = "%s"',
        'const string apiKey = "%s";',
        'db_pwd = backup = "%s"',
        'db_pwd=backup=other="%s"',
        'backup = db_pwd = "%s"',
        'db_pwd = cfg["x"] = "%s"')],
    ('passphrase = "%s"', "correct horse battery"),
    ("x: str = '%s'\ndb_pwd = x", "correct horse battery"),
    ("db_pwd: %s user = 'somebody-else'", "zqhorse12"),
    ("db_pwd=%s", "zq1horse=battery"),
])
def test_literals_behind_types_and_chains(text, secret):
    assert masked(text % secret) == text % "[MASKED]"


@pytest.mark.parametrize("text,left", [  # made-up credentials
    ('db_pwd = "ab\\"cdefgh12345"', 'db_pwd = "[MASKED]"'),
    ('db_pwd = """zq-horse-battery9"""', 'db_pwd = """[MASKED]"""'),
    ("db_pwd = '''zq-horse\nbattery9'''", "db_pwd = '''[MASKED]'''"),
    ('db_pwd = "zq-horse" + "-battery9"', 'db_pwd = "[MASKED]" + "[MASKED]"'),
    ('db_pwd = "zq-" "horse-battery9"', 'db_pwd = "[MASKED]" "[MASKED]"'),
    ('x = "zq-" \\\n  "horse-battery9"\ndb_pwd = x', 'x = "[MASKED]" \\\n  "[MASKED]"\ndb_pwd = x'),
    ('title = "zq-" "horse-battery9"', 'title = "zq-" "horse-battery9"')])
def test_string_syntax(text, left):
    assert masked(text) == left


def test_what_is_no_secret_stays():
    # Made-up code.
    for text in ("colour: str = 'turquoise-blue'\npassword: str", "api_key = 'see the manual page'", "pwd = first == 'turquoise-blue'"):
        assert masked(text) == text


def test_secret_scan_of_odd_rows(documents):
    docs = documents((1, None), (2, ""), (None, "secret: abcdefgh1"), (3, "plain = words here")).withColumn("spans", F.lit(1))
    assert [r["n_assign"] for r in scan(docs).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    out = mask_secrets(docs)
    assert out.columns == docs.columns and out.where("text = 'secret: [MASKED]'").count() == 1 and out.count() == 4


ITEM = "one two three four five six seven eight nine ten eleven"


def test_contamination(spark, documents):
    bench = spark.createDataFrame([(7, ITEM), (8, "Short Item"), (9, None), (10, "!"), (11, ITEM)], "item_id long, text string")
    docs = documents((1, f"zero {ITEM.upper()}! end"), (2, "a short, item; short item"), (3, ITEM[:-20]), (4, None), (5, ""),
                     (2, "clean"))
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in decontamination.contamination(docs, bench).collect())
    assert got == [(1, 13, 11, ["11", "7"]), (2, 1, 0, []), (2, 5, 4, ["8"]), (3, 8, 0, []), (4, 0, 0, []), (5, 0, 0, [])]
    assert [r["doc_id"] for r in decontamination.without_benchmark_passages(docs, bench).orderBy("doc_id").collect()] == [3, 4, 5]


def test_many_windows_are_filtered_by_bits(spark, documents, monkeypatch):
    """Beyond the limit the results stay the same, even if the bits are too few and nearly all set."""
    spell = lambda k: " ".join(f"w{k * j % 997}" for j in range(1, 60))
    bench = spark.createDataFrame([(7, ITEM), *[(k, spell(k)) for k in range(100, 900)]], "item_id long, text string")
    docs = documents((1, ITEM), (2, "one two"), (3, f"x {spell(250)} y"), (4, spell(1001)[:-9]), (5, None), (6, "z " * 3000))
    rows = lambda: sorted(map(tuple, decontamination.contamination(docs, bench).collect()))
    want = rows()
    assert [r[2] for r in want] == [11, 0, 59, 0, 0, 0] and ["250"] == want[2][3]
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert rows() == want
    maybe = decontamination.bit_filter(decontamination.windows(bench), 40_000)
    assert decontamination.windows(docs.withColumnRenamed("doc_id", "item_id")).where(maybe(F.col("gram"))).count() < 150
    monkeypatch.setattr(decontamination, "FILTER_BITS", 32_768)
    assert rows() == want


def test_targets_fill_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 40)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # 375 words: a and null take twice their size, b and c divide the rest 2 to 1, and b is capped too.
    assert got == {"a": 20.0, None: 80.0, "b": pytest.approx(275 * 2 / 3), "c": pytest.approx(275 / 3)}


def test_mix_meets_targets_and_repeats(documents):
    docs = documents(*[(k, "w " * (5 + k % 7), "abc"[k % 3]) for k in range(900)], (900, None, None), (901, "", "a"))
    rows = mixing.mix(docs).collect()
    assert len(rows) == 902 and max(r["times"] for r in rows) <= 2
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert math.isclose(sum(r["size"] * r["times"] for r in own), own[0]["target"], rel_tol=0.02)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == sum(r["times"] for r in rows)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_archives_give_back_payloads(spark, tmp_path):
    rows = [(1, "u", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nX: y", None), (4, "u", "x" * 3_000_000), (5, "u", ""), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"{tmp_path}/archives")
    got = {r["record_id"]: r for r in warc.read_archives(manifest).collect()}
    assert len(got) == 6 and all(r["intact"] for r in got.values())
    assert got["urn:page:1"]["refers_to"] == "urn:page:2" and got["urn:page:1"]["payload"] is None
    assert bytes(got["urn:page:4"]["payload"]) == b"x" * 3_000_000 and got["urn:page:3"]["record_type"] == "revisit"
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_damage_is_noticed():
    member = next(warc.members(__import__("io").BytesIO(warc.record("response", "urn:page:1", "u", b"payload", None))))
    assert warc.parse(member)[-1] and not warc.parse(member.replace(b"payload\r", b"pay1oad\r"))[-1]


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Columns that stages might want for themselves, rows without an id, and repeated rows.
    names = ("toxicity", "found", "finish", "_shuffle", "_id", "row", "doc", "cluster")
    odd = docs.union(docs.limit(5)).union(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    odd = odd.withColumns({name: F.lit(f"own {name}") for name in names})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd, data_dir)
        assert out.columns[:len(odd.columns)] == odd.columns
        row = out.first()
        assert all(row[n] == f"own {n}" for n in names)
    assert 0 < corpus_pipeline.run(spark, data_dir).count() <= 2 * docs.count()
