"""Texts for the tests of the corpus operators."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

WORDS = "the river runs past old stone mills where people once ground wheat and barley for bread every autumn before snow came".split()


def sentence(seed: int, n: int = 40) -> str:
    """Words in an order that depends on ``seed``."""
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed + i) % 13) for i in range(n))


#: Texts that break careless code.  All of them are made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\r\nline", "x" * 200_000, "word " * 50_000, "日本語のテキスト", "é" * 99,
    "\0 zero \x1c\x85\xa0", "don't I'll WE'VE 12 3a", "<|endoftext|> x<|endoftext|>", "🙂🙂 👍🏽", "same text", "same text",
]
