"""Tests that invalid UTF-8, which Spark strings can contain, does not fail a corpus job."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import table
from tests.support import assert_rows_equal
from tillbook.llm import jobs
from tillbook.llm.packing import pack_documents
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.pii import PiiDetector, redact_personal_data
from tillbook.llm.url_filter import classify_urls
from tillbook.llm.warc import parse_page_id, read_archives, write_archives

# Synthetic, deliberately malformed: Latin-1, a truncated multi-byte character, and invalid bytes.
INVALID_UTF8 = [b"caf\xe9 au lait", b"cut \xf0\x9f", b"\x80 stray \xff\xfe bytes"]


def create_unvalidated_text_df(spark, values, id_col="doc_id", text_col="text"):
    df = table(spark, f"{id_col} long, {text_col} binary", enumerate(values))
    return df.withColumn(text_col, F.col(text_col).cast("string"))


def test_packing_tokenizes_invalid_bytes_as_replacement_character(spark):
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = sorted(
        pack_documents(
            create_unvalidated_text_df(spark, INVALID_UTF8), tokenizer_path, end_id=1
        ).collect()
    )
    assert [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces] == [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        + [1]
        for text in INVALID_UTF8
    ]


def test_encode_pieces_matches_sentencepiece_and_flags_lossy_rows(spark):
    model_file = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    encode = SentencePieceProcessor(model_file=model_file).encode
    rows = sorted(
        encode_pieces(
            create_unvalidated_text_df(spark, INVALID_UTF8), model_file
        ).collect()
    )
    assert rows == [(n, encode(text), False) for n, text in enumerate(INVALID_UTF8)]


@pytest.mark.parametrize("text", INVALID_UTF8)
def test_redaction_preserves_surrounding_text(spark, text):
    docs = create_unvalidated_text_df(
        spark, [text + b" someone@example.org and the very end"]
    )
    assert_rows_equal(
        redact_personal_data(docs, PiiDetector([0.0], 0.0, 0.0, {})),
        [(0, f"{text.decode(errors='replace')} <EMAIL> and the very end")],
    )


def test_classifies_urls_with_invalid_utf8(spark):
    urls = [b"http://a.example/caf\xe9", b"http://a.example/\xffwarez"]
    classified_df = classify_urls(
        create_unvalidated_text_df(spark, urls, "page_id", "url")
    )
    assert_rows_equal(
        classified_df.select("judgement.path", "judgement.verdict"),
        [("/caf�", "allow"), ("/�warez", "block")],
    )


def test_warc_round_trip_preserves_raw_bytes(spark, output_dir):
    pages = create_unvalidated_text_df(
        spark, INVALID_UTF8, "page_id", "html"
    ).withColumn("url", F.col("html"))
    write_archives(pages, output_dir)
    uris = ["caf%E9%20au%20lait", "cut%20%F0%9F", "%80%20stray%20%FF%FE%20bytes"]
    assert_rows_equal(
        read_archives(spark, output_dir).select(
            parse_page_id("record_id"), "target_uri", "payload"
        ),
        list(zip(range(len(INVALID_UTF8)), uris, INVALID_UTF8)),
    )
