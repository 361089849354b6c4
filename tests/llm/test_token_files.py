"""Token-id files: exact round trips, on small made-up texts."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from warta.llm import token_files
from warta.llm.huffman import Code, code_lengths
from warta.session import work_dir

END = 2
TEXTS = [None, "", " \n", "One two,three", "don't 'tis o'clock,'s X's1", "a" * 3000, "<|endoftext|> #1",
         "été ≮ ΣαΣ. AΣ.b İX", "tab\tand wide space\x1fmark",
         "price 3.50$/kg (100%)!?", "word " * 2000]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END]


def test_files_hold_the_ids_of_the_whole_texts_in_key_order(spark, small_batches):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", "x")] * 3
    random.Random(1).shuffle(rows)
    folder = work_dir(spark, "tokens-test")
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    token_files.write(df, folder, tokenizer_file(), END, n_shards=4)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == [None] * 3 + list(range(len(TEXTS)))
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, np.uint32).tolist()
        assert ids == plain_ids("no key" if r.key is None else TEXTS[r.key])
        assert (r.start, r.n_ids) == (start, len(ids))
        start += len(ids)
    stored = spark.read.parquet(f"{folder}/texts").collect()
    assert all(len(r.checkpoints) == 4 * -(-r.n_ids // token_files.BLOCK_IDS) for r in stored)


def test_no_texts_give_empty_files(spark):
    folder = work_dir(spark, "tokens-test")
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write(df, folder, tokenizer_file(), END)
    assert token_files.read(spark, folder).count() == 0


@settings(deadline=None)
@given(st.text())
def test_encoding_by_pieces_equals_encoding_whole_texts(text):
    import pyarrow as pa
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), END)
    ids, begins = encoder.encode(pa.array(["", text], pa.large_string()))
    assert ids.tolist() == [END] + plain_ids(text) and begins.tolist() == [0, 1, len(ids)]


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40), st.integers(6, 12))
def test_codes_are_complete_short_and_no_worse_than_any_fixed_length(counts, limit):
    counts = np.array(counts)
    lengths, used = code_lengths(counts, limit), np.count_nonzero(counts)
    assert ((lengths > 0) == (counts > 0)).all() and lengths.max() <= limit
    if used > 1:
        assert sum(2.0 ** -l for l in lengths[lengths > 0]) == 1
        assert (lengths * counts).sum() <= counts.sum() * int(used - 1).bit_length()


def test_an_unlimited_code_is_as_short_as_merging_the_two_smallest():
    import heapq
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 55])
    heap, bits = [c for c in counts.tolist() if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        bits += both
        heapq.heappush(heap, both)
    assert (code_lengths(counts, 16) * counts).sum() == bits
    assert (code_lengths(counts, 4) * counts).sum() > bits


def test_packed_symbols_can_be_read_from_any_checkpoint():
    symbols = np.random.default_rng(3).geometric(0.3, 500)
    code = Code(code_lengths(np.bincount(symbols), 16))
    data, begins, bit = code.pack(symbols, np.array([0, 200, 200, 500]))
    at = np.array([begins[0] * 8 + bit[150], begins[2] * 8 + bit[450]])
    got = code.unpack(np.frombuffer(data, np.uint8), at, np.array([50, 20]))
    assert got.tolist() == symbols[150:200].tolist() + symbols[450:470].tolist()
