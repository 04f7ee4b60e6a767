"""Token counts against the tokenizer itself."""

import os
import random

from tokenizers import Tokenizer

from varloom.llm import tokencount

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts that are hard to split.
TEXTS = [None, "", "  ", "It's we'll 'sun '' \"'s", "<|endoftext|>a<|startoftext|><|ENDOFTEXT|> <|endoftext|>'s", "é é ÀÇ 漢字 12ab", "\n\t x",
         "a" * 3000, "ΣΑΣ İx", "no-break space　wide", "!!!??? ...,,,", "😀😀 a😀"]


def test_counts_match_tokenizer_on_random_words(data_dir):
    whole, counter, r = Tokenizer.from_file(PATH), tokencount.WordCounter(PATH), random.Random(4)
    counter.transducer.most_states = 500
    letters = "aaabcdeeefghiiijklmnooopqrsssttttuvwxyzéüñß"
    for _ in range(6000):
        word = "".join(r.choice(letters) for _ in range(r.randrange(1, 14)))
        assert counter.of_text(word) == len(whole.encode(word, add_special_tokens=False).ids), word


def test_chunks_compose_to_the_whole(spark):
    whole = Tokenizer.from_file(PATH)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS + ["the cat sat " * 40, "longword" * 9 + " énd"])]
    documents = spark.createDataFrame(rows, "doc_id int, text string, row int")
    expected = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    for chunk in (7, 1 << 20):
        got = tokencount.token_counts(documents, PATH, chunk=chunk).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected and len(got) == len(rows)


def test_counts_match_tokenizer_on_documents(spark, data_dir):
    whole = Tokenizer.from_file(PATH)
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").limit(300)
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in tokencount.token_counts(documents, PATH).collect():
        assert r.n_tokens == len(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
