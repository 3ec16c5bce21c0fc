"""Token files: exact round trips, ids equal to those of whole texts, and reads of single ranges."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import token_files
from eventide.llm.token_files import BLOCK, Encoder, TokenFile, packed, unpacked

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = ["", None, "one", " two  words", "trailing  ", "tab\t x\n\n y", "a  b  c 　d  e", "don't 12 34%  <|endoftext|> x",
         "é è 日本 語 😀 😀", " ", "   ", "x" * 5000, "word " * 3000, "\r\n \x1c \x85 z"]


def definition(name="byte_bpe_50k.json"):
    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32 - 1])
def test_blocks_come_back(high):
    rng = np.random.default_rng(high)
    ids = rng.integers(0, high, 40 * BLOCK, dtype=np.uint64).astype(np.uint32)
    ids[::97] = high - 1
    data, sizes = packed(ids)
    assert sum(sizes) == len(data)
    assert (unpacked(data, np.cumsum(sizes) - sizes) == ids).all()


def test_few_large_ids_do_not_widen_a_block():
    ids = np.arange(BLOCK, dtype=np.uint32) % 8
    plain = len(packed(ids)[0])
    ids[5] = 50_000
    assert len(packed(ids)[0]) == plain + 5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    encode = Encoder(definition(name))
    found = []
    for lo, hi, ids, n in encode(pa.array(TEXTS)):
        assert hi - lo == len(n)
        found += np.split(ids, np.cumsum(n)[:-1])
    for text, ids in zip(TEXTS, found):
        assert ids.tolist() == [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_files_in_order_of_ids(spark, documents, tmp_path):
    rows = [((k * 7919) % 1000, TEXTS[k % len(TEXTS)]) for k in range(300)] + [(None, "no id"), (5, "again"), (5, "again")]
    manifest = token_files.write_token_files(documents(*rows), str(tmp_path / "ids"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encode = Encoder(definition()).tokenizer.encode
    at, want = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((key, at, ids.size, ids.tobytes()))
        at += ids.size
    got = token_files.read_token_files(manifest).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == [(k, s, n, bytearray(b)) for k, s, n, b in want]
    parts = sorted(manifest.collect())
    whole = np.frombuffer(b"".join(w[3] for w in want), "<u4")[:parts[0]["n_ids"]]
    for first, last in ((0, 1), (250, 270), (whole.size - 3, whole.size), (4, 4)):
        assert (TokenFile(parts[0]["path"]).ids(first, last) == whole[first:last]).all()


def test_no_documents(documents, tmp_path):
    manifest = token_files.write_token_files(documents(), str(tmp_path / "ids"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert token_files.read_token_files(manifest).count() == 0


def test_half_a_file_is_an_error(documents, tmp_path):
    manifest = token_files.write_token_files(documents((1, "a b")), str(tmp_path / "ids"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    path = manifest.first()["path"]
    with open(path, "rb") as file:
        data = file.read()
    (tmp_path / "half").write_bytes(data[:-4])
    with pytest.raises(ValueError):
        TokenFile(str(tmp_path / "half"))


def test_checksums(spark, data_dir):
    tokenizer = Encoder(definition()).tokenizer
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = token_files.token_ids(spark, data_dir).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    at = 0
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, ids.size, zlib.crc32(ids.tobytes()))
        at += ids.size
