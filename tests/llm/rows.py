"""Small document tables for the tests; all texts are made up."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(size=400, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(size)]


def prose(rng, words, n):
    """``n`` words in sentences and lines."""
    out = []
    for i in range(n):
        out.append(rng.choice(words))
        if i % 11 == 10:
            out[-1] += "."
    return "\n".join(" ".join(out[i : i + 40]) for i in range(0, n, 40))


#: Texts that real tables hold now and then.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "\n\nlast line\nlast line\n",
    "last line\nlast line",
    "é ß     日本 語 \u0085 x",
    "# $ % | < > & * #",
    "12345 67 !? !!",
    "a b c a b c a b c",
    "\x00 \x1f \x7f",
]


def words_of(text):
    return WORD.findall(text or "")


def lowered(text):
    """A-Z as a-z; other letters stay."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
