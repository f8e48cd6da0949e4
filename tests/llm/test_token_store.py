import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelspark.llm.direct_codes import DirectCodes
from panelspark.llm.queries import TOKENIZER, token_files
from panelspark.llm.texts import TextBatch
from panelspark.llm.token_store import TokenFile, read_tokens, write_tokens
from panelspark.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.builders import make_documents_df, generate_text


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library) -> Encoder:
    return Encoder(library)


def encode_with_library(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 7, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 5, 17, 32])
def test_direct_codes_support_random_access_and_range_reads(size, bits):
    rng = np.random.default_rng(size)
    values = rng.integers(2**bits, size=size) >> rng.integers(bits + 1, size=size)
    values[-1] = 2**bits - 1
    codes = DirectCodes.encode(values)
    positions = rng.permutation(size)
    assert codes.at(positions).tolist() == values[positions].tolist()
    random_ranges = np.sort(rng.integers(size, size=(5, 2))).tolist()
    for start, stop in [(0, size), (size, size), *random_ranges]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.at([size])


def test_direct_codes_compress_small_values():
    values = np.where(np.arange(100_000) % 100, 9, 49_000)
    levels = DirectCodes.encode(values).levels
    assert [level.width for level in levels] == [4, 12]
    assert (
        sum(
            level.chunks.nbytes + level.bitmap.nbytes + level.directory.nbytes
            for level in levels
        )
        < 70_000
    )


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ's.,! \n\x1f\xa0é́Σİ9") | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_encoding(library, encoder, texts):
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert encoder.by_word
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [encode_with_library(library, text) for text in texts]


def test_encoder_matches_library_on_all_latin1_character_pairs(library, encoder):
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    assert encoder.encode(TextBatch.of(pa.array([text])))[
        0
    ].tolist() == encode_with_library(library, text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "two  words\n\nand more."
    ids, _ = Encoder(Tokenizer.from_file(path)).encode(TextBatch.of(pa.array([text])))
    assert ids.tolist() == encode_with_library(Tokenizer.from_file(path), text)


def test_edge_case_rows_round_trip_in_order_with_random_access(
    spark, library, tmp_path
):
    rows = [(n, generate_text(40, n)) for n in range(30, 0, -1)]
    rows += [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (7, generate_text(40, 7)),
        (50, generate_text(150_000, 0)),
    ]
    rows += [(51, "a<|endoftext|>b 中文 🙂"), (52, "q" * 5000)]
    rows += [(n, "short") for n in range(100, 3100)]
    store_dir = tmp_path / "with space"
    docs = make_documents_df(spark, rows).withColumns(
        {"tie": lit(1), "start": lit("x")}
    )
    write_tokens(
        docs,
        str(store_dir),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
        file_tokens=100,
    )

    token_stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*encode_with_library(library, text), 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert_rows_equal(read_tokens(spark, str(store_dir)), expected)

    manifest = spark.read.parquet(f"{store_dir}/manifest").collect()
    assert len(manifest) > 1
    for entry in manifest:
        positions = np.array([entry.tokens - 1, 0, entry.tokens // 2])
        actual = TokenFile.open(f"{store_dir}/{entry.file}").codes.at(positions)
        assert actual.tolist() == [
            token_stream[entry.start + position] for position in positions
        ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(store_dir), resolve_tokenizer_path(TOKENIZER), end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_opening_truncated_file_raises(tmp_path):
    path = tmp_path / "tokens.dac"
    TokenFile(pa.array([1]), np.array([0, 3]), DirectCodes.encode(np.arange(3))).save(
        str(path)
    )
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-24])
    with pytest.raises(ValueError, match="cut off"):
        TokenFile.open(str(path))


def test_token_files_matches_reference_checksums_on_sample_data(
    spark, sample_dir, library
):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        collect_rows(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ):
        ids = np.array([*encode_with_library(library, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(token_files(spark, sample_dir), expected)
