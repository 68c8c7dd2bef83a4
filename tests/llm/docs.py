"""Small documents made up for the tests, with odd rows and clashing extra columns."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, digest int"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), -1, "?", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    """``n`` random words in sentences of five to twelve."""
    pick, out = random.Random(seed), []
    while len(out) < n:
        size = pick.randint(5, 12)
        words = ["".join(pick.choice(["ka", "lo", "mi", "re", "tu", "sen"]) for _ in range(pick.randint(1, 4))) for _ in range(size)]
        out += [*words[:-1], words[-1] + "."]
    return " ".join(out[:n])


def odd_texts():
    """Null, empty, blank, one word, no ASCII, repeated, very long."""
    return [None, "", " \t\n", "word", "Ünï çödé 漢字 　 x", "same text here", "same text here", prose(1, 30_000), "a" * 5000]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
