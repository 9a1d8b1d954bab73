"""Exact round trips of token files and the layout of page texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
from fleetstream.llm import jobs, page_text, token_files
from fleetstream.llm.elias_fano import EliasFano
from fleetstream.session import run_folder
from hypothesis import given, settings, strategies as st
from tests.llm import cases
from tokenizers import Tokenizer


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1 << 40)) | st.lists(st.integers(0, 9), max_size=2000))
def test_elias_fano_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    coded = EliasFano.encode(values)
    assert coded.decode().tolist() == values.tolist()
    assert [coded[k] for k in range(0, len(values), 7)] == values[::7].tolist()


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    coded = EliasFano.encode(ends)
    assert 8 * len(coded.low + coded.high + coded.steps) < 13 * len(ends)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\u2003\u3000  \x1caB1.,'é世😀<|>", max_size=40), max_size=5))
def test_pieces_encode_like_whole_texts(texts):
    encoder = token_files.shared_encoder(jobs.tokenizer_file())
    texts.append("a <|endoftext|>  b  don't\n x")
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, ends = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\r\xa0\x85\u2028éßñ×÷²µªЖд҂΄Ωʰ\u0301ab1.'|", max_size=40), max_size=5))
def test_letters_beyond_ascii_encode_like_whole_texts(texts):
    encoder = token_files.shared_encoder(jobs.tokenizer_file())
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, ends = encoder.encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want


def test_every_character_of_two_bytes_encodes_like_whole_texts():
    encoder = token_files.shared_encoder(jobs.tokenizer_file())
    texts = [before + chr(c) + after for c in range(0x80, 0x800) for before in ("", "a", "\n") for after in ("a", " b", ".")]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, ends = encoder.encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want


def test_words_are_pieces_of_their_own():
    """A word is encoded once, whatever stands next to it."""
    cut, firsts = token_files.pieces(pa.array(["café à Köln, où | дом там\nété\n\n", "b"]))
    assert cut.to_pylist() == ["café", " à", " Köln", ",", " où", " |", " дом", " там", "\n", "été", "\n\n", "b"]
    assert firsts.tolist() == [0, 11, 12]


def test_token_file_holds_the_corpus_in_order(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    path = run_folder(spark, "test-tokens")
    token_files.write_tokens(docs.repartition(5), jobs.tokenizer_file(), path, segment_tokens=5000)
    got = token_files.read_tokens(spark, path, with_ids=True).orderBy("doc_id").collect()
    texts = docs.orderBy("doc_id").collect()
    encoded = Tokenizer.from_file(jobs.tokenizer_file()).encode_batch([r.text or "" for r in texts], add_special_tokens=False)
    start = 0
    for row, doc, ids in zip(got, texts, encoded, strict=True):
        ids = ids.ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc.doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_page_layout():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p>";</script><body>
      <h1>Head &amp; more</h1><p>One <b>two</b>three<br>four<p>Five<p hidden>not<div style="display: none">no<p>no</div>
      <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>Size<tr><td>long name<td>1</table><pre>  keep
    this</pre>end"""
    assert page_text.render(html) == (
        "Head & more\n\nOne twothree\nfour\n\nFive\n\n- a\n- b\n\n  3. x\n  4. y\n\n"
        "Name       Size\nlong name  1\n\n  keep\n    this\n\nend")


def test_inline_tags_keep_preformatted_spaces():
    html = "<p>a<pre><span>def</span> <b>f</b>():  \n<i>    </i><b>return</b>  1 <br>  x<div> y</div>\n</pre>b"
    assert page_text.render(html) == "a\n\ndef f():\n    return  1\n  x\n y\n\nb"


def test_heads_end_where_the_body_begins():
    assert page_text.render("<head><title>T</title><p>Hello") == "Hello"
    assert page_text.render("<html><head>\n<meta charset=utf-8><noscript><img src=x>no</noscript><style>p{}</style>\nHello <b>you") == "Hello you"


def test_broken_pages_end():
    assert page_text.render(None) == page_text.render("") == ""
    assert page_text.render("<div>" * 20_000 + "deep") == "deep"
    assert page_text.render("a</p></table><td>b<![x[ c ]]>d<!-- open") .startswith("a")
    assert page_text.render("<table><tr><td>a<table><tr><td>in</table>b</table>c").split() == ["a", "in", "b", "c"]
