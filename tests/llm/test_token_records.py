import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlake.llm.token_records import CorruptRecord, frame, read_token_records, unframe, write_token_records
from adlake.llm.tokens import Encoder, encoder
from adlake.session import new_run_folder
from helpers import TOKENIZER, documents, token_ids

TEXTS = [None, "", "two words", "a  b \n c\t d ", "x\n  b", "don't we'll", "<|endoftext|>", "日本 語 12 345 é", "long " * 40_000, "x\n.", "two words"]


def test_round_trip_in_any_order(spark):
    folder = new_run_folder(spark, "test-records")
    index = write_token_records(documents(spark, TEXTS + ["lost"], [*range(len(TEXTS)), None]), folder, TOKENIZER, end_id=2)
    rows = read_token_records(spark, folder, index.orderBy("n_tokens").repartition(2)).orderBy("doc_id").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        ids = [*token_ids(text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark):
    folder = new_run_folder(spark, "test-records")
    index = write_token_records(documents(spark, []), folder, TOKENIZER)
    assert read_token_records(spark, folder, index).count() == 0


def test_damage_is_found():
    record = frame(b"payload")
    assert unframe(b"??" + record, 2) == b"payload"
    for at in range(len(record)):  # every single damaged byte, made for the test
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(CorruptRecord):
            unframe(bytes(damaged))
    with pytest.raises(CorruptRecord):
        unframe(record[:-1])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab'sé9.,!# \n\t\r\x1f 　日—")), max_size=30))
def test_encoding_by_words_equals_encoding_whole_texts(text):
    assert np.frombuffer(encoder(TOKENIZER).encode(text), "<u4").tolist() == token_ids(text)


def test_strings_of_added_tokens_get_their_ids():
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>\n<|endoftext|> y", "<|endoftext"):
        assert np.frombuffer(encoder(TOKENIZER).encode(text), "<u4").tolist() == token_ids(text)
    assert np.frombuffer(encoder(TOKENIZER).encode("a <|endoftext|> b"), "<u4").tolist() == [64, 220, 50256, 275]


def test_words_with_marks_after_them_are_not_split_anew():
    text = "the word*** año... naïve, word***\nword###"
    fresh, splits = Encoder(TOKENIZER), []
    split, fresh.split = fresh.split, lambda piece: splits.append(piece) or split(piece)
    assert np.frombuffer(fresh.encode(text), "<u4").tolist() == token_ids(text)
    assert splits == ["the"]  # only what no blank precedes
