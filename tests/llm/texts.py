"""Synthetic texts and shared helpers for the tests."""

import hashlib
import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces,\ttabs\r\nand\x0b\x0cfeeds \n\n ",
    "Größe ÉTÉ İstanbul ſ \u212a no\u00a0break \u2003 em \u0085 \u3000 wide\u2028 line",
    "漢字かな 🙂👩\u200d💻 \U0010ffff \ufffd \x00 \ufeff e\u0301",
    "<s> </s> <unk> <0x41> <|endoftext|> a  <|endoftext|>\n\nb \u2581mark\u2581\u2581 \u2581",
    "it's they'll  'tis 1234567 3.14 ---===>>> !!!???",
    " " * 70 + "x" + "a" * 1500,
]


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def collect_column_values(df, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda r: r[0]
        )
    ]
