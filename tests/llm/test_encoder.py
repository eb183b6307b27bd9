import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from straddlekit.llm import chunks
from straddlekit.llm.encoder import PIECES, WordEncoder, split_pieces
from straddlekit.llm.token_files import WaveletMatrix

TEXTS = [
    "It's THE end\tof a\x0bline,\r\nisn't it? 'tis 12 x3-y",
    "Élan ß Þing\x1cñandú × 5÷2 ('s) they'LL",
    None,
    "“Curly” quotes, 中文 and é stand beside plain words",
    "",
    "a <|endoftext|> inside <| a text |>",
    " \n ",
    "plain words again",
]


def test_plain_and_unusual_texts_side_by_side_get_the_ids_of_the_library():
    path = chunks.tokenizer_path()
    library = Tokenizer.from_file(path)
    found = [ids.tolist() for ids in WordEncoder(path).encode(pa.array(TEXTS))]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_words_that_differ_in_case_or_punctuation_only_are_not_split_one_by_one(monkeypatch):
    encoder = WordEncoder(chunks.tokenizer_path())
    monkeypatch.setattr(encoder, "words", lambda words: 1 / 0)
    plain, varied = encoder.encode(pa.array(["some words", "Some, WORDS."]))
    assert set(plain.tolist()) < set(varied.tolist())


def test_pieces_of_many_texts_are_those_of_each_text():
    draw = random.Random(3)
    parts = ["'", "'s", "'re", "'ll", "'v", "l", "e", "st", "é", "ß", "7", "42", ".", "--", "\x1c", " ", "\n", "\t", "\r", "'d"]
    texts = ["", "'", "'r", "it's", *("".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)), "'l"]
    pieces, ends = split_pieces(pa.array(texts))
    found = [pieces[a:b].to_pylist() for a, b in zip([0, *ends], ends)]
    assert found == [PIECES.findall(text) for text in texts]


def test_plain_texts_are_split_without_regular_expressions(monkeypatch):
    encoder = WordEncoder(chunks.tokenizer_path())
    monkeypatch.setattr(pc, "replace_substring_regex", lambda *_: 1 / 0)
    assert [len(ids) > 0 for ids in encoder.encode(pa.array(["It's 12 words.", " "]))] == [True, False]


def test_a_shard_of_many_blocks_reads_back():
    ids = np.random.default_rng(4).integers(0, 49_000, 200_001).astype(np.uint16)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(at) for at in (0, 65_535, 65_536, 200_000)] == ids[[0, 65_535, 65_536, 200_000]].tolist()
