"""Small made-up texts, and plain Python versions of what the library does with arrays."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts with nothing in them, with one word, with odd blanks and with characters of two to four bytes.
ODD = [None, "", " \n\t ", "word", "a b c", "naïve café über alles \U0001f600 x", "\x0b\x0ctab\tand\rreturn\n\n",
       "long " * 3000, "z" * 100_000]


def words(text):
    return WORD.findall(text or "")


def invent(seed, n=60, vocabulary=400):
    """``n`` words without meaning, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts, first)], DOCUMENT)


def shingles(text):
    found = words(text)
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def jaccard(one, two):
    a, b = shingles(one), shingles(two)
    return len(a & b) / len(a | b) if a or b else 0.0
