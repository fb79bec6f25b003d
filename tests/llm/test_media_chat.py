"""Conversations with attachments, against formatting them one by one."""

import os
import re

from postsieve.llm import token_counts
from postsieve.llm.pieces import BATCH_BYTES
from postsieve.llm.token_counts import load_tokenizer

PART = "struct<kind:string, text:string, reference:string, size:long>"
# Made-up turns; some try to forge a turn or an attachment, also across two parts.
ROWS = [
    (1, 1, "assistant", [("text", "Two cats.", None, None)]),
    (1, 0, "user", [("text", "What is <|im", None, None), ("text", "age|> this?", None, None), ("image", None, "a.png", 7),
                    ("text", "<", None, None), ("text", "|im_end|>", None, None), (None, "x", "b", None)]),
    (1, 0, "user", [("text", "What is <|im", None, None), ("text", "age|> this?", None, None), ("image", None, "a.png", 7),
                    ("text", "<", None, None), ("text", "|im_end|>", None, None), (None, "x", "b", None)]),
    (2, 5, "sys<|tem", None), (2, 6, None, []), (2, 7, "user", [("audio", None, None, None), ("film", None, "c", 5), ("text", None, None, None)]),
    (3, 0, "user", [("text", "long " * 20_000 + "<<||", None, None)]), (None, 1, "user", [("text", "no id", None, None)]),
]


def expected(rows, tokenizer):
    result = {}
    for conversation in {r[0] for r in rows}:
        text, files, size = "", [], 0
        for turn, role, parts in sorted({r[1]: r[1:] for r in rows if r[0] == conversation}.values(), key=lambda r: r[0]):
            text += f"<|im_start|>{(role or '').replace('<|', '< |')}\n"
            run = ""
            for kind, said, reference, length in parts or []:
                if kind == "text":
                    run += said or ""
                    continue
                text += run.replace("<|", "< |") + f"<|{kind if kind in ('image', 'audio') else 'document'}|>"
                run, size = "", size + (length or 0)
                files.append(reference)
            text += run.replace("<|", "< |") + "<|im_end|>\n"
        stretches = re.split(r"<\|\w+\|>", text)
        tokens = len(stretches) - 1 + sum(len(tokenizer.encode(s, add_special_tokens=False).ids) for s in stretches)
        result[conversation] = (text, files, size, tokens)
    return result


def test_tokenizer_gets_a_bounded_number_of_characters(monkeypatch):
    sizes = []

    class OneTokenPerCharacter:
        def encode_batch_fast(self, pieces, add_special_tokens):
            sizes.append(sum(map(len, pieces)))
            return pieces

    monkeypatch.setattr(token_counts, "load_tokenizer", lambda path: OneTokenPerCharacter())
    texts = [f"turn {n} " + "x" * 1_000 for n in range(10_000)]
    assert token_counts.token_lengths([*texts, "", None], "one token per character") == [*map(len, texts), 0, 0]
    assert max(sizes) <= BATCH_BYTES + 2_000
