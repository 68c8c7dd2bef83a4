import hashlib
import json
import os
import random
import zipfile

import pytest
from tokenizers import Tokenizer

from tallyspark.llm import bpe, token_counts, web_archive
from tests.llm.docs import SCHEMA, documents, odd_texts, prose

TEXTS = [*odd_texts(), "a <|endoftext|> b<|startoftext|>", "I'll  say: don't\n\n 12345 \x1c \x85 ok", prose(2, 300)]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_whole_texts(spark):
    library = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 2048)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_and_decoded_text(spark):
    library = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: r for r in bpe.round_trip(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.round_trip(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_pieces_are_encoded_in_windows():
    library = tokenizer("byte_bpe_50k.json")
    coder, pick = bpe.Transducer(library.to_str()), random.Random(4)
    for letters in ("a", "ab", "thes", "aeinrst"):
        text = "".join(pick.choice(letters) for _ in range(3 * coder.window))
        assert coder.encode_piece(text.encode()) == library.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, tmp_path):
    shared, small = "x" * 2000, "y" * 10
    pages = [(1, "http://a/ b", shared), (2, None, shared), (3, "u", small), (4, "u", small), (5, "u", None), (9, "ü", shared)]
    folder = f"file://{tmp_path}/packages"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.record_id: r for r in web_archive.read_archives(spark, folder).collect()}
    assert len(got) == 6
    assert got["<urn:page:9>"].record_type == "response" and bytes(got["<urn:page:9>"].payload) == shared.encode()
    for page in (1, 2):
        record = got[f"<urn:page:{page}>"]
        assert (record.record_type, record.refers_to, record.payload_bytes) == ("revisit", "<urn:page:9>", 2000)
    assert all(got[f"<urn:page:{page}>"].record_type == "response" for page in (3, 4, 5))


def record(page, payload):
    row = {"page_id": page, "url": "u", "refers_to": None, "payload": payload, "payload_bytes": len(payload), "payload_digest": "x"}
    return web_archive.warc_record(row, "2000-01-01T00:00:00Z")


def package(path, archives, covered=True):
    """A package with several archive members, and one index for all."""
    with zipfile.ZipFile(path, "w") as out:
        lines = []
        for name, records in archives.items():
            out.writestr(f"archive/{name}", b"".join(records))
            ends = [sum(map(len, records[:i])) for i in range(len(records))]
            lines += [json.dumps({"filename": name, "offset": at, "length": len(r)}) for at, r in zip(ends, records)]
        out.writestr("indexes/all.cdxj", "\n".join(lines if covered else lines[:-1]))


def test_all_archive_members_are_read(spark, tmp_path):
    (tmp_path / "whole").mkdir(), (tmp_path / "cut").mkdir()
    archives = {"a.warc.gz": [record(i, b"p" * i) for i in range(5)], "b.warc.gz": [record(9, b"q")]}
    package(tmp_path / "whole/one.wacz", archives)
    got = {r.record_id: r.payload_bytes for r in web_archive.read_archives(spark, f"file://{tmp_path}/whole").collect()}
    assert got == {f"<urn:page:{i}>": i for i in range(5)} | {"<urn:page:9>": 1}
    package(tmp_path / "cut/one.wacz", archives, covered=False)
    with pytest.raises(Exception, match="not covered by its index"):
        web_archive.read_archives(spark, f"file://{tmp_path}/cut").collect()


def test_archives_of_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
    assert web_archive.read_archives(spark, folder).count() == 0


def test_file_without_directory_is_refused(spark, tmp_path):
    (tmp_path / "broken.wacz").write_bytes(b"not a package")  # deliberately broken, made up for the test
    with pytest.raises(Exception, match="no ZIP directory"):
        web_archive.read_archives(spark, f"file://{tmp_path}").collect()
