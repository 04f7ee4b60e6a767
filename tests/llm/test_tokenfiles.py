"""Token files: exact round trip, order, checksums and single-document reads."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from varloom.llm import tokenfiles
from varloom.session import scratch_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts that are hard to split into words.
TEXTS = ["It's  a day we'll\tsee", "", None, "<|endoftext|> x<|startoftext|>y", "é ́a ' s 's", "ÀÇ 漢字12 ab12!?",
         "\n", "long" * 3000, "漢字 漢字, ª", "word " * 20000, " lead and trail "]


def test_words_encode_as_the_whole_text():
    encoder, whole = tokenfiles.WordEncoder(PATH), Tokenizer.from_file(PATH)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
    for code in [*range(0x41, 0x250), 0x3A3, 0x3C2, 0x130, 0x1E9E, 0x4E00, 0xAC00]:
        word = "ba" + chr(code) + "e"
        for text in (word, word + ",", word.upper(), word.title() + "!***", word + "'s", word + "&1"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert not tokenfiles.WordEncoder(other).by_word


def test_round_trip_in_document_order(spark, monkeypatch):
    rows = [(7 * i % 31, TEXTS[i % len(TEXTS)], "x") for i in range(31)] + [(3, "again", "y"), (None, "no id", "z")]
    got = tokenfiles.encoded(spark.createDataFrame(rows, "doc_id long, text string, path string"), PATH).collect()
    whole, start, expected = Tokenizer.from_file(PATH), 0, []
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got)) == sorted(expected)


def test_file_reads_single_documents_and_notices_damage(tmp_path):
    path = str(tmp_path / "a.zst")
    writer = tokenfiles.FrameWriter(path)
    for k in range(5):
        writer.add(k * 10, np.arange(k * 100, dtype="<u4").tobytes())
    writer.close()
    reader = tokenfiles.FrameReader(path)
    assert reader.ids.tolist() == [0, 10, 20, 30, 40] and reader.tokens(3).tolist() == list(range(300))
    data = bytearray(open(path, "rb").read())
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read()
    assert len(plain) == 4 * 1000 + 8 * 5
    data[int(reader.at[2]) + 20] ^= 255
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        tokenfiles.FrameReader(path).tokens(2)
    assert tokenfiles.FrameReader(path).tokens(4).tolist() == list(range(400))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = scratch_dir(spark, "none")
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(empty, folder, PATH)).count() == 0
