import zlib

import numpy as np
from tokenizers import Tokenizer

from cuewise.llm.packing import best_fit_plan, pack
from cuewise.llm.token_files import read_document, read_token_files, write_token_files
from cuewise.llm.tokens import TextEncoder

# Made-up texts with odd white space, other scripts and repeated rows.
TEXTS = {7: "One two  three.\n\nFour", 1: None, 2: "", 3: "word " * 5000, 5: "été 東京 x\t y", 9: "One two  three.\n\nFour"}


def expected_ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [0]


def test_words_are_encoded_as_in_whole_texts(tokenizer):
    encoder = TextEncoder(tokenizer)
    for text in ["a b c", " a", "a ", "it's 's", "a,b ?! c_1 22x", "a\nb c\n", "a   b", "\x1c a", "x <|endoftext|> y", "<|endoftext|>", "a<|endoftext|", *TEXTS.values()]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() + [0] == expected_ids(tokenizer, text)


def test_plan_gives_every_piece_its_own_slot():
    lengths = {2048: 3, 1500: 7, 700: 9, 548: 4, 3: 1000, 1: 5}
    used = {}
    placed = 0
    for length, low, high, sequence, offset in best_fit_plan(lengths, 2048):
        for i in range(high - low + 1):
            used.setdefault(sequence + i, []).append((offset, length))
            placed += 1
    assert placed == sum(lengths.values())
    for slots in used.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(used) <= -(-sum(k * n for k, n in lengths.items()) // 2048) + 3


def test_packing_keeps_every_id(documents, tokenizer):
    rows = pack(documents(TEXTS), tokenizer).toPandas()
    for doc_id, text in TEXTS.items():
        ids = np.array(expected_ids(tokenizer, text), "<u4")
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own))) and own.length.sum() == len(ids)
        assert (own.length.iloc[1:] == 2048).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())


def test_sequences_have_no_gaps_and_no_overlaps(documents, tokenizer):
    texts = {i: "word " * (i * 37 % 900) for i in range(120)} | TEXTS
    rows = pack(documents(texts).union(documents({3: TEXTS[3]})), tokenizer).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) + 1


def test_packing_nothing(documents, tokenizer):
    assert pack(documents({}), tokenizer).count() == 0


def test_token_files_round_trip(spark, documents, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(TEXTS), path, tokenizer, shards=3)
    start = 0
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = expected_ids(tokenizer, TEXTS[row["doc_id"]])
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert read_document(spark, path, 5) == [expected_ids(tokenizer, TEXTS[5])]
    assert read_document(spark, path, 6) == []


def test_token_files_of_nothing(spark, documents, tokenizer, tmp_path):
    write_token_files(documents({}), str(tmp_path / "none"), tokenizer, shards=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
