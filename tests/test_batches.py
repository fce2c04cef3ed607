import tracemalloc

import pyarrow as pa

from docweave.functions.batches import SLICE_ROWS, map_values, slices
from docweave.functions.text import html_to_text, strip_html
from docweave.functions.tokens import bpe_decode, bpe_encode
from docweave.sources.files import parse_csv_files


def test_a_batch_is_never_held_as_python_objects_as_a_whole():
    pages = pa.array([f"<p>{n}</p>" + "x" * 10_000 for n in range(3_000)])  # made-up pages
    tracemalloc.start()
    texts = strip_html.func(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < pages.nbytes / 3
    assert texts.to_pylist() == [html_to_text(page) for page in pages.to_pylist()]


def test_slices_keep_every_row_in_order():
    batches = [pa.record_batch({"n": list(range(start, end))}) for start, end in ((0, 7), (7, 7), (7, 10))]
    parts = [part.column("n").to_pylist() for part in slices(batches, 3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_values_are_mapped_and_nulls_stay():
    assert map_values(len, pa.array(["a", None, "bcd"]), pa.int64(), rows=2).to_pylist() == [1, None, 3]
    assert map_values(len, pa.array([], pa.string()), pa.int64()).to_pylist() == []


class _Files:
    """Stands for a frame of files and gives back the function that is to run on its batches."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


def test_records_of_a_large_csv_file_are_handed_on_a_few_at_a_time():
    text = "name\n" + "".join(f"company {n}\n" for n in range(1_000))  # made-up records
    files = pa.record_batch({"path": ["a.csv", "b.csv"], "content": [text.encode(), b"\xff\xff\xff"]})
    parts = list(parse_csv_files(_Files(), ("name",))([files]))
    assert max(part.num_rows for part in parts) <= SLICE_ROWS
    rows = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert rows == [("a.csv", n, f"company {n}", None) for n in range(1_000)] + [("b.csv", -1, None, "undecodable_csv")]


class _Letters:
    """Stands for a tokenizer: every letter is a token."""

    def load(self):
        return self

    def encode_ordinary(self, text):
        return [ord(letter) for letter in text]

    def decode(self, tokens):
        return "".join(map(chr, tokens))


def test_token_ids_are_handed_on_a_few_rows_at_a_time():
    texts = pa.array([None, "", *map(str, range(1_000))])
    parts = list(bpe_encode(_Letters()).func(iter([texts, texts])))
    assert max(map(len, parts)) <= SLICE_ROWS
    assert pa.concat_arrays(parts).to_pylist() == 2 * [None, [], *([ord(letter) for letter in str(n)] for n in range(1_000))]


def test_decoded_windows_are_handed_on_a_few_rows_at_a_time():
    words = [None, "", *map(str, range(1_000))]
    tokens = pa.array([word if word is None else [ord(letter) for letter in word] for word in words], pa.list_(pa.int32()))
    parts = list(bpe_decode(_Letters()).func(iter([tokens, tokens])))
    assert max(map(len, parts)) <= SLICE_ROWS
    assert pa.concat_arrays(parts).to_pylist() == 2 * words
