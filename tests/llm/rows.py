"""Small made-up documents with the oddities that every operator has to bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, bucket int"
SYLLABLES = {"en": "the and ing ion er ly th wh ould".split(), "fr": "é le eau oi aux ent qu è ou".split()}


def prose(rnd: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


def row(doc_id, text, lang="en"):
    # ``key`` and ``bucket`` are extra columns whose names operators may use inside.
    return (doc_id, text, lang, "web", len(text or ""), "extra", 1)


def odd_documents(seed: int = 1) -> list[tuple]:
    rnd = random.Random(seed)
    texts = [prose(rnd, rnd.randint(1, 120), lang) for lang in ("en", "fr") for _ in range(15)]
    docs = [row(i, t, "en" if i < 15 else "fr") for i, t in enumerate(texts)]
    docs += [row(100, None), row(101, ""), row(102, "?! ..."), row(103, " \t\n\x0b"), row(104, "Ünïcödé 漢字 \x1c a b 🎉"),
             row(105, texts[0]), row(106, texts[0]), row(107, prose(rnd, 9_000)), row(108, "x" * 5_000), row(109, "na " * 2_000)]
    return docs + docs[:2] + [row(None, texts[3]), (110, texts[4], None, None, None, None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
