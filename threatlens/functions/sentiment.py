"""Lexicon-based sentiment in the style of VADER (Hutto and Gilbert, ICWSM 2014).

The scorer follows VADER's published rules over a caller-supplied lexicon:

1. Split on whitespace, strip ASCII punctuation from the ends of a token unless that would leave
   two characters or fewer, and drop one-character tokens.
2. Look up the lower-cased token. An all-capitals hit in mixed-case text gains 0.733 in magnitude.
3. Look back up to three tokens that are not lexicon words: a booster or dampener shifts the
   magnitude by 0.293, scaled by 1, 0.95 or 0.9 with distance; a negator multiplies by -0.74, but
   ``never so`` and ``never this`` raise it. ``least`` right before the word negates it as well, unless
   ``at`` or ``very`` stands before that. Boosters themselves, and ``kind`` of ``kind of``, weigh nothing.
   With a third such token before it, a word in or next to an idiom takes the idiom's valence, and
   ``kind of`` and its like before it take off 0.293.
4. Valences before the first ``but`` are halved and those after it multiplied by 1.5.
5. ``!`` adds 0.292 each (at most four); two or three ``?`` add 0.18 each, more add 0.96.
6. ``compound = s / sqrt(s^2 + 15)`` to four places; ``pos``, ``neg`` and ``neu`` are the shares
   of ``sum(v + 1)`` over positive tokens, ``sum(|v| + 1)`` over negative ones and the count of
   neutral tokens, to three places.

All work stays in JVM expressions: a small
lexicon becomes a literal map, a large one is joined to the exploded tokens (``score_frame``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions import patterns as P

# VADER constants: booster shift, capital emphasis, negation factor, normalisation alpha.
B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74
ALPHA = 15.0

# Words that negate the sentiment of a following lexicon word (VADER's negation list).
NEGATORS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Intensifiers that raise the magnitude of a following lexicon word (VADER's booster list).
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping",
    "flippin", "frackin", "fracking", "fricking", "frickin", "frigging", "friggin", "fully",
    "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly", "hugely",
    "incredible", "incredibly", "intensely", "major", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "total", "totally", "tremendous", "tremendously", "uber", "unbelievably",
    "unusually", "utter", "utterly", "very",
]

# Dampeners that lower the magnitude of a following lexicon word (VADER's booster list).
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "kinda", "kindof", "kind-of", "less", "little",
    "marginal", "marginally", "occasional", "occasionally", "partly", "scarce", "scarcely",
    "slight", "slightly", "somewhat", "sorta", "sortof", "sort-of",
]

# Two-word dampeners (VADER's booster list).
DAMPENING_PHRASES = ["just enough", "kind of", "sort of"]

# Valences of idioms (VADER's list of special cases).
IDIOMS = {
    "the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0,
    "cut the mustard": 2.0, "kiss of death": -1.5, "hand to mouth": -2.0,
}

# A lexicon with at most this many terms is inlined as a literal map; larger ones are joined.
MAP_LOOKUP_LIMIT = 512
# A lexicon is broadcast to the join only below this many terms.
BROADCAST_TERMS_LIMIT = 2_000_000

SCORE_TYPE = "struct<neg:double,neu:double,pos:double,compound:double>"
# ASCII punctuation stripped from the ends of tokens.
PUNCTUATION = """!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """VADER tokens of a text: whitespace split, ends stripped of punctuation, length > 1."""
    t = F.regexp_replace(_col(text), P.STRIP, "")
    parts = F.split(t, P.WHITESPACE_RUN)

    # The stripped form stands beside the token, so that it is made only once.
    both = F.transform(parts, lambda tok: F.struct(tok.alias("whole"), F.btrim(tok, F.lit(PUNCTUATION)).alias("bare")))
    stripped = F.transform(both, lambda t: F.when(F.length(t["bare"]) <= 2, t["whole"]).otherwise(t["bare"]))
    return F.coalesce(F.filter(stripped, lambda w: F.length(w) > 1),
                      F.array().cast("array<string>"))


def _is_caps(tok: Column) -> Column:
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def _lit_array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _phrase_valence(low: Column, i: Column, v: Column, phrased: Column) -> Column:
    """The valence ``v`` of token ``i`` after the idioms and dampening phrases it touches, if ``phrased``."""
    def phrase(first: int, last: int) -> Column:
        return F.array_join(F.slice(low, i + first + 1, last - first + 1), " ")

    idioms = lexicon_map(sorted(IDIOMS.items()))
    before = [F.try_element_at(idioms, phrase(*span)) for span in ((-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))]
    after = [F.try_element_at(idioms, phrase(*span)) for span in ((0, 2), (0, 1))]
    dampened = phrase(-3, -2).isin(*DAMPENING_PHRASES) | phrase(-2, -1).isin(*DAMPENING_PHRASES)
    return F.coalesce(F.when(phrased, F.coalesce(*after, *before)), v) + F.when(phrased & dampened, B_DECR).otherwise(0.0)


def add_scores(df: DataFrame, text_col: str, lookup: Callable[[Column, Column], Column],
               out_col: str, parts_col: str | None = None) -> DataFrame:
    """Add the sentiment struct of ``text_col`` to ``df``.

    ``lookup(i, word)`` gives the valence of the 0-based token ``i`` whose lower-cased form is
    ``word``, or null when it is not a lexicon term. Intermediates are staged as columns so each
    is computed once per row. ``parts_col`` adds what the compound score is made of: an array of
    ``position``, ``word``, its ``valence`` in the lexicon, the ``value`` it has in the text, and the
    ``modifiers`` found before it; marks of emphasis stand at the end as one word without a position.
    """
    text = F.col(text_col)
    staged = df.withColumn("_tok", tokens(text))
    tok = F.col("_tok")
    staged = staged.withColumns({"_low": F.transform(tok, F.lower), "_caps": F.transform(tok, _is_caps)})
    staged = staged.withColumn("_capdiff", F.array_contains("_caps", True) & F.array_contains("_caps", False))
    low, cap_diff = F.col("_low"), F.col("_capdiff")
    # Per-token features, computed once per token: lexicon valence (null if none), booster
    # shift, negation and capitals. Word lists use IN, which Spark evaluates with a hash set.
    staged = staged.withColumns({
        "_lex": F.transform(low, lambda w, i: lookup(i, w)),
        "_shift": F.transform(low, lambda w: F.when(w.isin(*BOOSTERS_UP), B_INCR).when(
            w.isin(*BOOSTERS_DOWN), B_DECR).otherwise(0.0)),
        "_negw": F.transform(low, lambda w: w.isin(*NEGATORS) | w.endswith("n't")),
        "_but": F.array_position(low, F.lit("but")) - 1,
        "_phrased": F.array_join(low, " ").rlike("|".join([*IDIOMS, *DAMPENING_PHRASES])),
    })
    lex, shift_w, neg_w, caps = F.col("_lex"), F.col("_shift"), F.col("_negw"), F.col("_caps")
    but_at = F.col("_but")

    def valence(i: Column) -> Column:
        base = F.get(lex, i)
        cap = F.when(F.get(caps, i) & cap_diff,
                     F.when(base > 0, C_INCR).when(base < 0, -C_INCR).otherwise(0.0)
                     ).otherwise(0.0)

        def look_back(v: Column, j: Column) -> Column:
            k = i - j
            usable = (k >= 0) & F.get(lex, k).isNull()
            scale = F.when(j == 1, 1.0).when(j == 2, 0.95).otherwise(0.9)
            raw = F.get(shift_w, k)
            shift = F.when(v < 0, -raw).otherwise(raw) + F.when(
                (raw != 0) & F.get(caps, k) & cap_diff,
                F.when(v > 0, C_INCR).otherwise(-C_INCR)).otherwise(0.0)
            shifted = v + shift * scale
            stressed = F.when(j == 2, never(2) & so(1)).when(j == 3, (never(3) & so(2)) | so(1)).otherwise(False)
            factor = F.when(stressed, F.when(j == 2, 1.5).otherwise(1.25)).when(F.get(neg_w, k), N_SCALAR).otherwise(1.0)
            return F.when(usable, shifted * factor).otherwise(v)

        def back(number: int) -> Column:
            return F.coalesce(F.get(low, i - number), F.lit(""))

        def never(number: int) -> Column:
            return back(number) == "never"

        def so(number: int) -> Column:
            return back(number).isin("so", "this")

        v = F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), base + cap, look_back)
        v = _phrase_valence(low, i, v, F.col("_phrased") & (i >= 3) & F.get(lex, i - 3).isNull())
        least = (back(1) == "least") & F.get(lex, i - 1).isNull() & ~back(2).isin("at", "very")
        silent = F.get(low, i).isin(*BOOSTERS_UP, *BOOSTERS_DOWN) | ((F.get(low, i) == "kind") & (F.coalesce(F.get(low, i + 1), F.lit("")) == "of"))
        side = F.when((but_at >= 0) & (i < but_at), 0.5).when((but_at >= 0) & (i > but_at), 1.5).otherwise(1.0)
        return F.when(base.isNull() | silent, F.lit(0.0)).otherwise(v * F.when(least, N_SCALAR).otherwise(1.0) * side)

    n = F.size(tok)
    staged = staged.withColumn("_vals", F.when(
        n > 0, F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), valence)
    ).otherwise(F.array().cast("array<double>")))
    vals = F.col("_vals")
    bangs = F.least(F.length(text) - F.length(F.regexp_replace(text, "!", "")), F.lit(4))
    quest = F.length(text) - F.length(F.regexp_replace(text, r"\?", ""))
    staged = staged.withColumns({
        "_raw": F.aggregate(vals, F.lit(0.0), lambda a, x: a + x),
        "_punct": F.coalesce(bangs * 0.292 + F.when(quest > 3, 0.96).when(
            quest > 1, quest * 0.18).otherwise(0.0), F.lit(0.0)),
        "_psum": F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1.0).otherwise(0.0)),
        "_nsum": F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x < 0, x - 1.0).otherwise(0.0)),
        "_neu": F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x == 0, 1.0).otherwise(0.0)),
    })
    raw, punct = F.col("_raw"), F.col("_punct")
    psum, nsum = F.col("_psum"), F.col("_nsum")
    staged = staged.withColumns({
        "_s": F.when(raw > 0, raw + punct).when(raw < 0, raw - punct).otherwise(raw),
        "_padj": F.when(psum > F.abs(nsum), psum + punct).otherwise(psum),
        "_nadj": F.when(psum < F.abs(nsum), nsum - punct).otherwise(nsum),
    })
    s_, padj, nadj, neu = F.col("_s"), F.col("_padj"), F.col("_nadj"), F.col("_neu")
    staged = staged.withColumn("_total", padj + F.abs(nadj) + neu)
    total = F.col("_total")
    safe = F.when(total > 0, total).otherwise(F.lit(1.0))
    zero = F.lit(0.0)
    has = (n > 0) & text.isNotNull()
    compound = F.round(F.greatest(F.least(s_ / F.sqrt(s_ * s_ + ALPHA), F.lit(1.0)), F.lit(-1.0)), 4)
    result = F.struct(
        F.when(has, F.round(F.abs(nadj / safe), 3)).otherwise(zero).alias("neg"),
        F.when(has, F.round(F.abs(neu / safe), 3)).otherwise(zero).alias("neu"),
        F.when(has, F.round(F.abs(padj / safe), 3)).otherwise(zero).alias("pos"),
        F.when(has, compound).otherwise(zero).alias("compound"),
    )
    if parts_col:
        def modifiers(i: Column) -> Column:
            near = [F.when((i >= j) & F.get(lex, i - j).isNull() & ((F.get(shift_w, i - j) != 0) | F.get(neg_w, i - j)), F.get(low, i - j)) for j in (3, 2, 1)]
            return F.array_compact(F.array(*near, F.when((but_at >= 0) & (but_at != i), F.lit("but"))))

        words = F.transform(vals, lambda v, i: F.struct(i.alias("position"), F.get(tok, i).alias("word"), F.get(lex, i).alias("valence"), v.alias("value"), modifiers(i).alias("modifiers")))
        marks = F.struct(F.lit(None).cast("int").alias("position"), F.regexp_replace(text, "[^!?]", "").alias("word"),
                         F.lit(None).cast("double").alias("valence"), (s_ - raw).alias("value"), F.array().cast("array<string>").alias("modifiers"))
        staged = staged.withColumn(parts_col, F.filter(F.concat(words, F.array(marks)), lambda part: part["value"] != 0))
    helpers = ["_tok", "_low", "_capdiff", "_lex", "_shift", "_negw", "_caps", "_but", "_phrased", "_vals", "_raw", "_punct", "_psum", "_nsum",
               "_neu", "_s", "_padj", "_nadj", "_total"]
    return staged.withColumn(out_col, result).drop(*helpers)


def lexicon_map(pairs: Sequence[tuple[str, float]]) -> Column:
    """A literal map term -> valence from a small, already collected lexicon."""
    if not pairs:
        return F.create_map().cast("map<string,double>")
    keys = F.array(*[F.lit(t) for t, _ in pairs])
    vals = F.array(*[F.lit(float(v)) for _, v in pairs])
    return F.map_from_arrays(keys, vals)


def lexicon_lookup(pairs: Sequence[tuple[str, float]]) -> Callable[[Column, Column], Column]:
    """A ``lookup`` for ``add_scores`` from a small, already collected lexicon.

    Spark goes through a map's keys one by one, so words that are no terms, as most, are first told by IN.
    """
    valences, terms = lexicon_map(pairs), [term for term, _ in pairs]
    return lambda i, word: F.when(word.isin(*terms), F.try_element_at(valences, word))


def score_frame(df: DataFrame, lexicon: DataFrame, key_cols: Sequence[str], text_col: str,
                out_col: str = "sentiment", parts_col: str | None = None) -> DataFrame:
    """Add a sentiment struct column to ``df`` scored against ``lexicon(term, valence)``.

    ``key_cols`` must identify rows uniquely. A lexicon of at most ``MAP_LOOKUP_LIMIT`` terms is
    collected (its size is checked first) and inlined as a map, so scoring is a narrow
    projection. A larger lexicon is joined to the exploded tokens instead: only lexicon hits are
    grouped back per row, then joined to ``df`` by key.
    """
    lex = lexicon.select(F.col("term").cast("string"), F.col("valence").cast("double"))
    small = lex.limit(MAP_LOOKUP_LIMIT + 1).collect()
    if len(small) <= MAP_LOOKUP_LIMIT:
        pairs = sorted((r["term"], r["valence"]) for r in small if r["term"] is not None)
        return add_scores(df, text_col, lexicon_lookup(pairs), out_col, parts_col)
    keys = list(key_cols)
    tok = df.select(*keys, tokens(text_col).alias("_tok"))
    exploded = tok.select(*keys, F.posexplode("_tok").alias("_pos", "_word"))
    n_terms = lex.count()
    side = F.broadcast(lex) if n_terms <= BROADCAST_TERMS_LIMIT else lex
    hits = (exploded.join(side, F.lower(F.col("_word")) == F.col("term"))
            .groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("_pos", "valence"))).alias("_hits")))
    joined = df.join(hits, keys, "left").withColumn(
        "_hits", F.coalesce(F.col("_hits"), F.create_map().cast("map<int,double>")))
    hm = F.col("_hits")
    return add_scores(joined, text_col, lambda i, word: F.try_element_at(hm, i), out_col, parts_col
                      ).drop("_hits")


def threat_level(compound, profile: str) -> Column:
    """High / Medium / Low threat from a compound score; null stays null.

    ``analyze``: High at or below -0.5, Medium at or below -0.2. ``collect``: High at or below
    -0.5, Medium strictly between -0.5 and -0.2, so exactly -0.2 is Low.
    """
    c = _col(compound)
    if profile == "analyze":
        level = F.when(c <= -0.5, "High").when(c <= -0.2, "Medium").otherwise("Low")
    elif profile == "collect":
        level = F.when(c <= -0.5, "High").when(c < -0.2, "Medium").otherwise("Low")
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return F.when(c.isNotNull(), level)


def confidence(compound) -> Column:
    """Indicator confidence: 85 at or below -0.5, 65 at or below -0.2, else 45 (also for null)."""
    c = _col(compound)
    return F.when(c <= -0.5, 85).when(c <= -0.2, 65).otherwise(45).cast("int")


def sentiment_text(s) -> Column:
    """The collector's textual form of a score struct: {'neg': x, 'neu': y, 'pos': z, 'compound': c}."""
    st = _col(s)
    return F.format_string("{'neg': %s, 'neu': %s, 'pos': %s, 'compound': %s}",
                           st["neg"].cast("string"), st["neu"].cast("string"),
                           st["pos"].cast("string"), st["compound"].cast("string"))
