"""A direct, single-machine statement of the SIF keyword matching, used as the expected result.

It follows the definitions word by word with pandas and NumPy and shares no code with the
library.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

ALPHA = 1e-3


def clean(s):
    if s is None:
        return None
    s = s.replace("\x00", "")
    return s or None


def german_keywords(facts: pd.DataFrame) -> list[str]:
    de = facts[facts["c9"].fillna("").str.startswith("DE")]
    return sorted({k for k in (clean(x) for x in de["c15"]) if k is not None})


class Sif:
    def __init__(self, corpus: list[str], vectors: pd.DataFrame, n_components: int = 1):
        self.vec = {w: np.asarray(v, dtype=np.float64) for w, v in zip(vectors["word"], vectors["vector"])}
        self.dim = len(next(iter(self.vec.values())))
        self.counts = Counter(t for p in corpus for t in p.split())
        self.total = sum(self.counts.values())
        rows = [self.mean(p) for p in corpus]
        m = np.array([r for r in rows if r is not None])
        vals, vecs = np.linalg.eigh(m.T @ m)
        comps = vecs[:, np.argsort(vals)[::-1][:n_components]].T
        for c in comps:
            j = np.argmax(np.abs(c))
            if c[j] < 0:
                c *= -1
        self.components = comps

    def weight(self, w):
        if w in self.counts:
            return ALPHA / (ALPHA + self.counts[w] / self.total)
        return ALPHA / (ALPHA + 1.0 / (self.total + 1.0))

    def mean(self, phrase):
        toks = phrase.split()
        if not toks:
            return None
        s = np.zeros(self.dim)
        for t in toks:
            if t in self.vec:
                s += self.weight(t) * self.vec[t]
        return s / len(toks)

    def embed(self, phrase):
        v = self.mean(phrase)
        if v is None:
            return None
        for u in self.components:
            v = v - (v @ u) * u
        return v


def clean_category(c: str) -> str:
    c = c.replace("/", " ").replace("&", " ").strip().lower()
    return " ".join(c.split())


def unit(v):
    if v is None:
        return None
    n = np.linalg.norm(v)
    return None if n == 0 else v / n


def top_categories(model: Sif, keywords: list[str], taxonomy: pd.DataFrame, k: int = 3):
    cats = [(cid, name, unit(model.embed(clean_category(name)))) for cid, name in
            zip(taxonomy["category_id"], taxonomy["category"])]
    cats = [c for c in cats if c[2] is not None]
    out = []
    for kwd in keywords:
        e = unit(model.embed(kwd.lower()))
        if e is None:
            continue
        scored = sorted(((round(1 - float(e @ u), 12), cid, name) for cid, name, u in cats))
        for r, (d, cid, name) in enumerate(scored[:k], 1):
            out.append((kwd, r, cid, name, d))
    return pd.DataFrame(out, columns=["keyword", "rank", "category_id", "category", "distance"])
