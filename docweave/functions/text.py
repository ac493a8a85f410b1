"""Per-value text helpers for the index's ``ru_en`` analysis chain.

``operators.analysis`` splits ordinary texts with Spark's own functions and calls
:func:`word_tokens` only for texts with other characters, and :func:`ru_en_term` for the
words. The chain, in order:
standard tokenizer (Unicode word boundaries), lower-casing, English stop words,
Porter stemmer, English possessive removal, Russian stop words, Snowball Russian
stemmer. The stemmers are written from the published algorithm descriptions
(Porter 1980; the Snowball Russian stemmer).
"""

from __future__ import annotations

from functools import lru_cache

import regex

MAX_TOKEN_LENGTH = 255

# English stop words of the index's analyzer, matched exactly on lower-cased tokens.
ENGLISH_STOP_WORDS = frozenset("""
a an and are as at be but by for if in into is it no not of on or such that the their then
there these they this to was will with
""".split())

# The Snowball Russian stop word list, matched exactly on lower-cased tokens.
RUSSIAN_STOP_WORDS = frozenset("""
и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне
было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него
до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть надо ней
для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет ж тогда
кто этот говорил того потому этого какой совсем ним здесь этом один почти мой тем чтобы нее
кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об другой
хоть после над больше тот через эти нас про всего них какая много разве сказала три эту моя
впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю
между
""".split())

_WORD_CHAR = regex.compile(r"[\p{L}\p{Nd}\p{Extended_Pictographic}\p{Regional_Indicator}]")
_BOUNDARY = regex.compile(r"\b", flags=regex.WORD | regex.V1)


# Apostrophes join two letters (or digits) only; one cannot start a word segment.
_APOSTROPHES = "'\u2019\uff07"


def _segments(text: str) -> list[str]:
    """Word segments by the full Unicode rules, holding a letter, digit or emoji.

    The segmenter used here keeps an apostrophe at the start of a segment attached to
    the word after it ('twas); the rules give the apostrophe a segment of its own, so
    it is cut off.
    """
    out = []
    for seg in _BOUNDARY.split(text):
        if seg and seg[0] in _APOSTROPHES:
            seg = seg.lstrip(_APOSTROPHES)
        if seg and _WORD_CHAR.search(seg):
            out.append(seg)
    return out


def word_tokens(text: str | None) -> list[str]:
    """Lower-cased word tokens of ``text`` in order (Unicode default word boundaries).

    Segments without a letter, digit, ideograph or emoji (spaces, punctuation) are
    dropped; a segment longer than 255 characters is split every 255 characters.
    """
    if not text:
        return []
    return [seg[start:start + MAX_TOKEN_LENGTH].lower()
            for seg in _segments(text) for start in range(0, len(seg), MAX_TOKEN_LENGTH)]


# ---------------------------------------------------------------------------
# Porter (1980) stemmer.

def _cons(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """Number of vowel-consonant sequences in ``stem`` ([C](VC)^m[V])."""
    n, i, size = 0, 0, len(stem)
    while i < size and _cons(stem, i):
        i += 1
    while i < size:
        while i < size and not _cons(stem, i):
            i += 1
        if i >= size:
            break
        while i < size and _cons(stem, i):
            i += 1
        n += 1
    return n


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _cons(w, n - 1) and not _cons(w, n - 2) and _cons(w, n - 3)
            and w[-1] not in "wxy")


# Step 2 and 3 rewrites, in the order the algorithm tries them; the first suffix that
# matches decides, and it is replaced only when the remaining stem has measure > 0.
_STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"))
_STEP3 = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", ""))
# Step 4 suffixes removed when the remaining stem has measure > 1.
_STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _rewrite(w: str, rules) -> str:
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[:-len(suffix)]
            return stem + repl if _measure(stem) > 0 else w
    return w


def porter_stem(w: str) -> str:
    """Porter stemmer; words of one or two characters are left alone."""
    if len(w) <= 2:
        return w
    # Step 1a: plurals.
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # Step 1b: -eed, -ed, -ing.
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        cut = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            cut = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            cut = w[:-3]
        if cut is not None:
            w = cut
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_cons(w) and w[-1] not in "lsz":
                w = w[:-1]
            elif _measure(w) == 1 and _cvc(w):
                w += "e"
    # Step 1c: y -> i when the stem has a vowel.
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _rewrite(w, _STEP2)
    w = _rewrite(w, _STEP3)
    # Step 4: remove a suffix from a stem of measure > 1 (-ion only after s or t).
    for suffix in _STEP4:
        if w.endswith(suffix):
            stem = w[:-len(suffix)]
            if suffix == "ion" and not (stem and stem[-1] in "st"):
                continue
            if _measure(stem) > 1:
                w = stem
            break
    # Step 5: final -e, and -ll.
    if w.endswith("e"):
        m = _measure(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("l") and _double_cons(w) and _measure(w) > 1:
        w = w[:-1]
    return w


# ---------------------------------------------------------------------------
# Snowball Russian stemmer.

_RU_VOWELS = frozenset("аеиоуыэюя")

# Ending groups of the published algorithm. "after_a" endings are removed only when
# preceded by а or я (which stays); the others are removed outright.
_PERFECTIVE_AFTER_A = ("в", "вши", "вшись")
_PERFECTIVE = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
              "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_AFTER_A = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют",
                 "ны", "ть", "ешь", "нно")
_VERB = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им",
         "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть",
         "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
         "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы",
         "ь", "ию", "ью", "ю", "ия", "ья", "я")
_DERIVATIONAL = ("ост", "ость")
_SUPERLATIVE = ("ейш", "ейше")


def _longest(w: str, limit: int, groups) -> tuple[str, bool] | None:
    """The longest ending of ``w`` inside ``w[limit:]`` among the groups, with its group flag."""
    best = None
    for endings, after_a in groups:
        for e in endings:
            if w.endswith(e) and len(w) - len(e) >= limit and (best is None or len(e) > len(best[0])):
                best = (e, after_a)
    return best


def _remove(w: str, limit: int, groups) -> str | None:
    """Remove the longest matching ending, or return None when nothing is removed."""
    hit = _longest(w, limit, groups)
    if hit is None:
        return None
    ending, after_a = hit
    stem = w[:-len(ending)]
    if after_a and not (len(stem) - 1 >= limit and stem[-1] in "ая"):
        return None
    return stem


def _regions(w: str) -> tuple[int, int]:
    """Start of RV (after the first vowel) and of R2, as in the published algorithm."""
    size = len(w)

    def gopast(pos, want_vowel):
        while pos < size:
            if (w[pos] in _RU_VOWELS) == want_vowel:
                return pos + 1
            pos += 1
        return None

    rv = gopast(0, True)
    if rv is None:
        return size, size
    pos = gopast(rv, False)
    pos = gopast(pos, True) if pos is not None else None
    pos = gopast(pos, False) if pos is not None else None
    return rv, (pos if pos is not None else size)


def russian_stem(word: str) -> str:
    """Snowball Russian stemmer; words without a Russian vowel are returned unchanged."""
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    if rv >= len(w):
        return w
    # Step 1.
    stem = _remove(w, rv, ((_PERFECTIVE_AFTER_A, True), (_PERFECTIVE, False)))
    if stem is not None:
        w = stem
    else:
        stem = _remove(w, rv, ((_REFLEXIVE, False),))
        if stem is not None:
            w = stem
        stem = _remove(w, rv, ((_ADJECTIVE, False),))
        if stem is not None:
            w = stem
            stem = _remove(w, rv, ((_PARTICIPLE_AFTER_A, True), (_PARTICIPLE, False)))
            if stem is not None:
                w = stem
        else:
            stem = _remove(w, rv, ((_VERB_AFTER_A, True), (_VERB, False)))
            if stem is None:
                stem = _remove(w, rv, ((_NOUN, False),))
            if stem is not None:
                w = stem
    # Step 2: a final и.
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3: derivational ending inside R2.
    hit = _longest(w, rv, ((_DERIVATIONAL, False),))
    if hit is not None and len(w) - len(hit[0]) >= r2:
        w = w[:-len(hit[0])]
    # Step 4: superlative, doubled н, soft sign.
    hit = _longest(w, rv, ((_SUPERLATIVE, False), (("н", "ь"), False)))
    if hit is not None:
        ending = hit[0]
        if ending in _SUPERLATIVE:
            w = w[:-len(ending)]
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif ending == "н":
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        else:
            w = w[:-1]
    return w


_POSSESSIVE = ("'s", "’s", "＇s")


def strip_possessive(term: str) -> str:
    """Remove a trailing s after an apostrophe (ASCII, right single quote or full-width)."""
    for p in _POSSESSIVE:
        if term.endswith(p):
            return term[:-2]
    return term


@lru_cache(maxsize=200_000)
def ru_en_term(token: str) -> str | None:
    """The indexed term of one lower-cased token, or None when the chain drops it."""
    if token in ENGLISH_STOP_WORDS:
        return None
    term = strip_possessive(porter_stem(token))
    if term in RUSSIAN_STOP_WORDS:
        return None
    return russian_stem(term)


def ru_en_terms(text: str | None) -> list[str | None]:
    """One entry per token of ``text``: its term, or None where the chain dropped the token.

    The list index is the token position, so positions survive removals.
    """
    return [ru_en_term(t) for t in word_tokens(text)]
