import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ingestgate.llm.text import text_slices
from ingestgate.llm.tokens import wordwise_tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_are_those_of_the_whole_text(tokenizer_dir, odd_texts, name):
    with open(f"{tokenizer_dir}/{name}") as f:
        definition = f.read()
    rng = random.Random(1)
    letters = "ab é'sS1  \n\t\x1c\x85  　Σσ́-…\r"
    texts = odd_texts + ["".join(rng.choices(letters, k=rng.randrange(25))) for _ in range(3000)]
    whole = Tokenizer.from_str(definition)
    names = [token.content for token in whole.get_added_tokens_decoder().values()]
    texts += [text.replace("{}", name) for name in names for text in ("{}", "a{}b", "a {} b", " {}\n{}", "word {}word", "<{}{}>", "\t{} \u3000 {}.")]
    texts += ["".join(rng.choices([*letters, *names], k=rng.randrange(12))) for _ in range(2000)]
    tokenizer, got = wordwise_tokenizer(definition), []
    for part in text_slices(pa.array(texts, pa.string()), 5000):
        ids, bounds = tokenizer.encode(part)
        got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    assert got == [np.array(whole.encode(t or "", add_special_tokens=False).ids).tolist() for t in texts]
