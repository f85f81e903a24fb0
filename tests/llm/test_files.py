"""Archives, token records and chat records read back as they were written."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from boxwise.llm import chat, token_records, warc


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archives_keep_one_copy_of_long_payloads(spark, scratch):
    long = "<p>Blåbær</p>" * 200
    html = {1: long, 2: "short", 3: long, 4: "short", 5: None, 6: "", 7: long + "!"}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, file string")
    index = warc.write_archives(pages, scratch, date="2026-01-05T00:00:00Z")
    found = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(index, scratch, with_payload=False)).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        kind = ("revisit", 3) if i == 1 else ("response", None)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == kind
    # Made up for this test: an index that names another response than the archive does.
    wrong = index.withColumn("refers_to", F.col("refers_to") + 4)
    with pytest.raises(PythonException, match="does not refer to page 7"):
        warc.read_archives(wrong, scratch).collect()


def test_token_records_hold_the_ids(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = {3: "Hello, World! it's", 1: None, 2: "", 9: "a<|endoftext|>b É" * 50, 5: "x " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index = token_records.write_token_records(docs, tokenizer_path("word_bpe_49k.json"), scratch, end_id=1)
    found = {r.doc_id: (r.start, r.ids) for r in token_records.read_token_records(index, scratch).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert found[i] == (start, ids)
        start += len(ids)


def test_damaged_records_are_refused():
    assert token_records.crc32c(b"123456789") == 0xE3069283  # the published check value
    record = bytearray(token_records.frame(b"some ids"))
    assert bytes(token_records.unframe(memoryview(record))) == b"some ids"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(memoryview(record))


# Made-up chat turns, full of marks and half marks.
TURNS = [(1, 0, "system", "Be <|end|> brief"), (1, 1, "user", "<\\|turn|>\n"), (1, 2, "assistant", "<|says|><|endoftext|> ok "),
         (1, 2, "assistant", "<|says|><|endoftext|> ok "), (1, None, "assistant", "late"), (2, 0, "assistant", None),
         (2, 5, None, "né 漢字 🙂"), (2, 700, "assistant", " <\\\\|"), (None, 0, "user", "whose?"), (3, 1, "assistant", "é" * 70_000),
         (4, 0, "assistant", "a <"), (4, 1, "assistant", "\\|b")]


def test_chat_records_say_what_was_said(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    read = chat.read_conversations(chat.format_conversations(turns, path), path)
    said = {}
    for r in sorted(read.collect(), key=lambda r: (r.conv_id or 0, r.part, r.piece)):
        turns_so_far, learned = said.get(r.conv_id, ([], ""))
        said[r.conv_id] = turns_so_far + [tuple(t) for t in r.turns], learned + r.learned
    digests = {r.conv_id: r for r in chat.conversation_digests(read).collect()}
    for conv_id in (1, 2, 3, 4, None):
        want = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        learned = "".join(text for role, text in want if role == "assistant")
        assert said[conv_id] == (want, learned)
        lines = "".join(f"{role}\n{text}\n" for role, text in want)
        found = digests[conv_id]
        assert (found.n_turns, found.turns_sha256) == (len(want), hashlib.sha256(lines.encode()).hexdigest())
        assert (found.loss_chars, found.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_masks_end_with_the_turns():
    ends = np.array([3, 5, 9, 9, 12, 15])
    assert chat.learned_tokens(ends, np.array([[3, 9], [9, 9], [12, 15]])).tolist() == [False, True, True, True, False, True]


def test_empty_tables(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.write_archives(pages, scratch, date="2026-01-05T00:00:00Z")
    assert warc.resolve_revisits(warc.read_archives(index, scratch, with_payload=False)).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = token_records.write_token_records(docs, tokenizer_path("word_bpe_49k.json"), scratch, end_id=1)
    assert token_records.read_token_records(index, scratch).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    assert chat.conversation_digests(chat.read_conversations(chat.format_conversations(turns, path), path)).count() == 0
