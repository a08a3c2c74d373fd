"""Porter's (1980) suffix-stripping stemmer as staged Spark column expressions.

Each step of the algorithm is one projection, applied to a DataFrame of
distinct terms, so the stemmer runs in the JVM inside generated code and the
cost grows with the vocabulary, not with the number of tokens. The word
measure m and the other conditions of the algorithm are regular expressions
over consonant (C) and vowel (V) runs; a leading 'y' is upper-cased while the
steps run so that it counts as a consonant, as the algorithm defines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_c = "[^aeiou]"
_v = "[aeiouy]"
_C = _c + "[^aeiouy]*"
_V = _v + "[aeiou]*"
M_GT0 = f"^({_C})?{_V}{_C}"                 # m > 0
M_EQ1 = f"^({_C})?{_V}{_C}({_V})?$"         # m = 1
M_GT1 = f"^({_C})?{_V}{_C}{_V}{_C}"         # m > 1
HAS_VOWEL = f"^({_C})?{_v}"                 # *v*
M1_CVC = f"^{_C}{_v}[^aeiouwxy]$"           # m = 1 and *o
DOUBLE_C = r"([^aeiouy])\1$"                # *d

# Step 2: (m > 0) suffix -> replacement, in the paper's order.
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
         ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
         ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
         ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
# Step 3: (m > 0) suffix -> replacement.
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", "")]
# Step 4: (m > 1) suffixes removed; 'ion' also needs the stem to end in s or t.
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _stem_of(w: Column, suffix: str) -> Column:
    return F.left(w, F.length(w) - F.lit(len(suffix)))


def _rule_list(w: Column, rules, cond) -> Column:
    """The first rule whose suffix matches decides: replace if ``cond`` holds, else keep."""
    out = None
    for suffix, repl, *extra in rules:
        stem = _stem_of(w, suffix)
        ok = cond(stem) if not extra else extra[0](stem)
        value = F.when(ok, F.concat(stem, F.lit(repl))).otherwise(w)
        out = F.when(w.endswith(suffix), value) if out is None else out.when(w.endswith(suffix), value)
    return out.otherwise(w)


def _step1a(w: Column) -> Column:
    return (F.when(w.endswith("sses"), F.concat(_stem_of(w, "sses"), F.lit("ss")))
            .when(w.endswith("ies"), F.concat(_stem_of(w, "ies"), F.lit("i")))
            .when(w.endswith("ss"), w)
            .when(w.endswith("s"), _stem_of(w, "s"))
            .otherwise(w))


def _step1b_cut(w: Column) -> Column:
    """First half of step 1b: EED, ED and ING. Marks a successful ED/ING cut with a '#' prefix."""
    eed = _stem_of(w, "eed")
    ed = _stem_of(w, "ed")
    ing = _stem_of(w, "ing")
    return (F.when(w.endswith("eed"),
                   F.when(eed.rlike(M_GT0), F.concat(eed, F.lit("ee"))).otherwise(w))
            .when(w.endswith("ed") & ed.rlike(HAS_VOWEL), F.concat(F.lit("#"), ed))
            .when(w.endswith("ing") & ing.rlike(HAS_VOWEL), F.concat(F.lit("#"), ing))
            .otherwise(w))


def _step1b_fix(w: Column) -> Column:
    """Second half of step 1b, for words whose ED or ING was removed."""
    x = F.substring(w, 2, 1 << 30)
    last = F.right(x, F.lit(1))
    fixed = (F.when(x.endswith("at") | x.endswith("bl") | x.endswith("iz"), F.concat(x, F.lit("e")))
             .when(x.rlike(DOUBLE_C),
                   F.when(~last.isin("l", "s", "z"), F.left(x, F.length(x) - F.lit(1))).otherwise(x))
             .when(x.rlike(M1_CVC), F.concat(x, F.lit("e")))
             .otherwise(x))
    return F.when(w.startswith("#"), fixed).otherwise(w)


def _step1c(w: Column) -> Column:
    stem = _stem_of(w, "y")
    return F.when(w.endswith("y") & stem.rlike(HAS_VOWEL), F.concat(stem, F.lit("i"))).otherwise(w)


def _step2(w: Column) -> Column:
    return _rule_list(w, STEP2, lambda s: s.rlike(M_GT0))


def _step3(w: Column) -> Column:
    return _rule_list(w, STEP3, lambda s: s.rlike(M_GT0))


def _step4(w: Column) -> Column:
    rules = []
    for suffix in STEP4:
        if suffix == "ion":
            rules.append((suffix, "", lambda s: s.rlike(M_GT1) & (s.endswith("s") | s.endswith("t"))))
        else:
            rules.append((suffix, ""))
    return _rule_list(w, rules, lambda s: s.rlike(M_GT1))


def _step5a(w: Column) -> Column:
    stem = _stem_of(w, "e")
    drop = stem.rlike(M_GT1) | (stem.rlike(M_EQ1) & ~stem.rlike(M1_CVC))
    return F.when(w.endswith("e") & drop, stem).otherwise(w)


def _step5b(w: Column) -> Column:
    return F.when(w.endswith("ll") & w.rlike(M_GT1), F.left(w, F.length(w) - F.lit(1))).otherwise(w)


STEPS = (_step1a, _step1b_cut, _step1b_fix, _step1c, _step2, _step3, _step4, _step5a, _step5b)


def with_stem(df: DataFrame, term_col: str = "term", stem_col: str = "stem") -> DataFrame:
    """Add the Porter stem of lower-case ``term_col`` as ``stem_col``.

    Apply it to distinct terms and join the result back, so each word is stemmed once.
    """
    w = "_w"
    out = df.withColumn(w, F.when(F.col(term_col).startswith("y"),
                                  F.concat(F.lit("Y"), F.substring(F.col(term_col), 2, 1 << 30)))
                        .otherwise(F.col(term_col)))
    for step in STEPS:
        out = out.withColumn(w, step(F.col(w)))
    return out.withColumn(stem_col, F.replace(F.col(w), F.lit("Y"), F.lit("y"))).drop(w)
