"""Packing, byte-pair ids and token files: least padding by trying all cuts, and exact round trips."""

import base64
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlestream.llm import byte_bpe, jobs, length_buckets, pieces, token_files
from candlestream.llm.pieces import Encoded, id_lists
from candlestream.llm.textblocks import text_blocks
from candlestream.session import new_run_folder

# Made up for the test.
TEXTS = [None, "", " ", "  two  spaces ", "tabs\t\tand\n\n lines \n", "it's we'll 12345 !!!", "日本語テキスト é 😀",
         "a" * 3000, "=" * 777, "".join(random.Random(1).choices("etaoinshr", k=900)), "<|endoftext|> as text",
         " odd   spaces \x1c here", *[f"plain words {i} come again and again" for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)


def test_boundaries_have_the_least_padding_of_all():
    deal = random.Random(2)
    for _ in range(20):
        lengths = deal.sample(range(1, 60), 8)
        counts = [deal.randrange(1, 30) for _ in lengths]

        def padding(ends):
            return sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts))

        least = min(padding([*cut, max(lengths)]) for k in range(3) for cut in combinations(lengths, k))
        found = length_buckets.optimal_boundaries(lengths, counts, 3)
        assert len(found) <= 3 and padding(found) == least


def test_packing_keeps_every_token_and_the_budget(spark):
    sizes = [None, 0, -4, 1, 99, 100, 101, 1050, *[i % 70 + 1 for i in range(500)]]
    rows = spark.createDataFrame([(i, n, 1) for i, n in enumerate(sizes)], "doc_id long, n int, batch int")
    packed = length_buckets.pack(rows, F.col("n"), max_length=100, buckets=4, batch_tokens=1000).toPandas()
    assert packed.groupby("id").n_tokens.sum().tolist() == [max(n or 0, 0) for n in sizes]
    assert (packed.n_tokens + packed.padding == packed.bucket_length).all() and packed.padding.min() >= 0
    batches = packed[packed.bucket_length > 0].groupby(["bucket_length", "batch"]).size().reset_index(name="n")
    assert (batches.n * batches.bucket_length <= 1000).all()
    for length, part in batches.groupby("bucket_length"):  # all batches of a bucket but the last are full
        assert (part.sort_values("batch").n[:-1] == 1000 // length).all()
    assert length_buckets.pack(rows.where("n > 5000"), F.col("n")).count() == 0


def test_documents_are_packed_by_their_token_ids(docs):
    tokenizer = Tokenizer.from_buffer(token_files.read_tokenizer())
    tokenizer.encode_special_tokens = True
    sizes = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    found = jobs.packed(docs).toPandas()
    assert found.groupby("doc_id").n_tokens.sum().tolist() == sizes
    assert found.n_tokens.max() <= length_buckets.MAX_LENGTH


def test_byte_pairs_equal_the_public_encoder_and_decode_back(docs):
    ranks = byte_bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).toPandas().set_index("doc_id")
    for row_id, text in ((i * 3, text or "") for i, text in enumerate(TEXTS)):
        assert list(found.ids[row_id]) == public.encode_ordinary(text)
        assert bytes(found.decoded[row_id]) == text.encode()


def test_long_texts_and_words_cost_in_proportion():
    # Made up for the test: one word of 200,000 letters, and a text of over a million tokens.
    ranks = byte_bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    deal = random.Random(7)
    word = "".join(deal.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    text = " ".join(["some", "wörds", "123", "again,"] * 300_000)
    texts = pa.array([word, None, text])
    block, = text_blocks(texts, 1 << 30)
    ids, sizes = byte_bpe.merger(ranks).encoder.encode(block)
    assert ids.tolist() == public.encode_ordinary(word) + public.encode_ordinary(text)
    assert sizes[1] == 0 and sizes[2] > 1_000_000
    decoded = byte_bpe.decoder(ranks).decode(id_lists(Encoded(ids, sizes)))
    assert decoded == [word.encode(), b"", text.encode()]


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 500)  # so that the memory is cut down again and again
    content = token_files.read_tokenizer()
    tokenizer = token_files.opened_tokenizer(content)
    signs = [*[" "] * 8, *"\n\t\r\xa0\u3000éß日本aTx1.,'_…\x1c\0\x7f\x85—😀", "the", "'s", "'ll", "<|endoftext|>", "e\u0301"]
    deal = random.Random(8)
    texts = ["".join(deal.choices(signs, k=deal.randrange(30))) for _ in range(5000)]
    encoder = token_files.piece_encoder.__wrapped__(content)
    for block in text_blocks(pa.array(texts), 1 << 14):
        ids, sizes = encoder.encode(block)
        whole = tokenizer.encode_batch(texts[block.first:block.first + block.rows], add_special_tokens=False)
        assert ids.tolist() == [x for found in whole for x in found.ids]
        assert sizes.tolist() == encoder.count(block).tolist() == [len(found.ids) for found in whole]


def test_token_files_give_back_every_document_in_order(spark, docs):
    content = token_files.read_tokenizer()
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    folder = new_run_folder(spark, "tokens")
    files = token_files.write_tokens(docs, folder, content, end_id=2, length=64)
    found = token_files.read_tokens(spark, folder).toPandas().sort_values("doc_id")
    start = 0
    for row, text in zip(found.itertuples(), TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert files.agg(F.sum("n_tokens")).first()[0] == start


def test_token_files_of_an_empty_table(spark, docs):
    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(docs.where("doc_id < 0"), folder, token_files.read_tokenizer(), end_id=2)
    assert token_files.read_tokens(spark, folder).count() == 0
