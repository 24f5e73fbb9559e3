"""The Snowball Russian stemmer, following the published algorithm description.

Regions: RV is the part of the word after its first vowel; R2 is the region
after the first non-vowel following a vowel, taken twice.  All endings are
removed from within RV only; the derivational ending must lie in R2.  'ё' is
read as 'е'.  Words without a Russian vowel are returned unchanged.
"""

from __future__ import annotations

VOWELS = frozenset("аеиоуыэюя")

# Ending groups, as listed in the algorithm.  Endings of the "preceded by а or я"
# groups are removed only when the letter before them is а or я (inside RV).
PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
             "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть",
          "ешь", "нно")
VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им",
          "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть",
          "ишь", "ую", "ю")
NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой",
        "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь",
        "ию", "ью", "ю", "ия", "ья", "я")
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(w: str) -> tuple[int, int]:
    """Start offsets of RV and R2 (len(w) when empty)."""
    n = len(w)
    i = 0
    while i < n and w[i] not in VOWELS:
        i += 1
    rv = i + 1 if i < n else n
    # R1: after the first non-vowel following a vowel; R2: the same within R1.
    def after_vc(start: int) -> int:
        j = start
        while j < n and w[j] not in VOWELS:
            j += 1
        while j < n and w[j] in VOWELS:
            j += 1
        return j + 1 if j < n else n
    r1 = after_vc(0)
    r2 = after_vc(r1) if r1 < n else n
    return rv, r2


def _longest(word: str, start: int, groups):
    """Longest ending from ``groups`` that lies wholly at or after ``start``.
    Returns (ending, group index) or (None, None)."""
    best, gi = None, None
    for g, endings in enumerate(groups):
        for e in endings:
            if word.endswith(e) and len(word) - len(e) >= start and (best is None or len(e) > len(best)):
                best, gi = e, g
    return best, gi


def _remove(word: str, start: int, group1, group2=None):
    """Remove the longest ending of group1 (needs а/я before it, within RV) or
    group2.  Returns the new word, or None when nothing was removed."""
    groups = (group1,) if group2 is None else (group1, group2)
    e, g = _longest(word, start, groups)
    if e is None:
        return None
    cut = len(word) - len(e)
    if group2 is not None and g == 0:
        if cut - 1 < start or word[cut - 1] not in "ая":
            return None
    return word[:cut]


def stem(word: str | None) -> str | None:
    if word is None:
        return None
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    if rv >= len(w):
        return w
    # Step 1
    out = _remove(w, rv, PERFECTIVE_GERUND_1, PERFECTIVE_GERUND_2)
    if out is not None:
        w = out
    else:
        r = _remove(w, rv, REFLEXIVE)
        if r is not None:
            w = r
        a = _remove(w, rv, ADJECTIVE)
        if a is not None:
            w = a
            p = _remove(w, rv, PARTICIPLE_1, PARTICIPLE_2)
            if p is not None:
                w = p
        else:
            v = _remove(w, rv, VERB_1, VERB_2)
            if v is not None:
                w = v
            else:
                n = _remove(w, rv, NOUN)
                if n is not None:
                    w = n
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3
    d = _remove(w, r2, DERIVATIONAL)
    if d is not None:
        w = d
    # Step 4
    if w.endswith("нн") and len(w) - 2 >= rv:
        w = w[:-1]
    else:
        s = _remove(w, rv, SUPERLATIVE)
        if s is not None:
            w = s
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif w.endswith("ь") and len(w) - 1 >= rv:
            w = w[:-1]
    return w
