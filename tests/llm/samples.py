"""Small invented document tables with copies, near copies, shared lines and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id int"


def invented_documents(seed: int = 7, size: int = 60) -> list[tuple[int, str | None]]:
    """Made-up word salad: passages recur within and across documents; some rows are odd."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßñ😀") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    passages = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 90))) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(size):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.3 else
                         " ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 80))))
            parts.append(rng.choice(["\n", " ", "\t\n ", "\r\n"]))
        texts.append("".join(parts))
    texts += [None, "", " \n\t", "one", "One", "a b", "x" * 700, "x" * 350 + " " + "x" * 350, "la " * 120,
              "\n\n\n", passages[0], passages[0].upper(), passages[0] + "\n", " ".join(vocabulary) * 4]
    texts += [texts[3], texts[3], texts[5] + "  ", "tail " + texts[8][:400]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark, rows, partitions: int = 3):
    """The rows as a table with the other columns of documents and some with clashing names."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "k", 1) for i, t in rows], SCHEMA) \
        .repartition(partitions)
