"""Lexicon sentiment as column expressions: a compound score in [-1, 1].

Tokens are looked up in a valence lexicon (a map literal, so the lookup
runs in the JVM); the rules adjust each token's valence:

* negation: a negator among the three preceding tokens flips and damps
  the valence (× −0.74);
* boosters: an intensifier right before a word adds ±0.293 in the word's
  direction, a dampener subtracts it;
* capitals: an all-capital sentiment word in a text that is not all
  capitals adds ±0.733;
* contrast: valences before 'but' are halved and those after it × 1.5;
* exclamation: each '!' (up to four) adds 0.292 in the sign of the sum.

The sum s is normalised as s / √(s² + 15).  The lexicon and word lists are
arguments; the defaults are a small general-purpose English set.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Valence of common English sentiment words, on a −4 … +4 scale; most values are those of the public VADER lexicon.
DEFAULT_LEXICON = {
    "good": 1.9, "great": 3.1, "nice": 1.8, "love": 3.2, "lovely": 2.8, "like": 1.5, "best": 3.2,
    "better": 1.9, "beautiful": 2.9, "happy": 2.7, "glad": 2.0, "fun": 2.3, "awesome": 3.1,
    "amazing": 2.8, "excellent": 3.2, "wonderful": 2.7, "perfect": 2.7, "calm": 1.3, "enjoy": 2.2,
    "fresh": 1.3, "clean": 1.7, "bright": 1.9, "hope": 1.9, "thanks": 1.9, "win": 2.8, "safe": 1.9,
    "bad": -2.5, "worse": -2.1, "worst": -3.1, "awful": -2.0, "terrible": -2.1, "horrible": -2.5,
    "hate": -2.7, "sad": -2.1, "angry": -2.3, "dirty": -1.9, "ugly": -2.3, "poor": -2.1,
    "wrong": -2.1, "fear": -2.2, "scared": -1.9, "cry": -2.1, "lost": -1.3, "pain": -2.3,
    "broken": -1.9, "kill": -3.7, "dead": -3.3, "storm": -0.9, "disaster": -3.1, "worthless": -2.9,
    "stupid": -2.4, "boring": -1.3, "tired": -1.9, "sick": -2.3, "lonely": -2.0, "toxic": -2.7,
}

# Words that negate the sentiment of a following word.
DEFAULT_NEGATORS = ["not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "cannot",
                    "dont", "don't", "isnt", "isn't", "wasnt", "wasn't", "without"]

# Intensifiers (add emphasis) and dampeners (reduce it).
DEFAULT_BOOSTERS = ["very", "really", "extremely", "so", "totally", "absolutely", "incredibly", "completely"]
DEFAULT_DAMPENERS = ["slightly", "somewhat", "barely", "hardly", "kinda", "little"]

# Weights of the rules, as published with that lexicon.
NEGATION_SCALE = -0.74
BOOST = 0.293
CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
NORMALIZATION_ALPHA = 15.0


def with_compound_score(
    df: DataFrame,
    text: str,
    out: str = "sentiment",
    lexicon: dict[str, float] | None = None,
    negators=None,
    boosters=None,
    dampeners=None,
) -> DataFrame:
    """Adds the compound sentiment of column ``text`` as ``out``; NULL text gives NULL.

    Per-row arrays (raw tokens, lower-case tokens, the position of 'but',
    whether the text mixes case) are projected once as columns, so the
    per-token lambda only indexes them: the work is linear in the tokens.
    Stateless and JVM-side, so it runs unchanged on streams.
    """
    lexicon = DEFAULT_LEXICON if lexicon is None else lexicon
    negators = DEFAULT_NEGATORS if negators is None else negators
    boosters = DEFAULT_BOOSTERS if boosters is None else boosters
    dampeners = DEFAULT_DAMPENERS if dampeners is None else dampeners

    lex = F.create_map(*[x for k, v in lexicon.items() for x in (F.lit(k), F.lit(float(v)))])
    neg = F.array(*[F.lit(w) for w in negators])
    boo = F.array(*[F.lit(w) for w in boosters])
    dam = F.array(*[F.lit(w) for w in dampeners])

    tmp = df.withColumn("_raw", F.filter(F.split(F.col(text), r"[^\p{L}\p{N}_']+"), lambda t: t != ""))
    tmp = tmp.withColumn("_low", F.transform("_raw", lambda t: F.lower(t)))
    tmp = tmp.withColumns(
        {
            "_mixed": F.exists("_raw", lambda t: (F.upper(t) == t) & (F.lower(t) != t))
            & F.exists("_raw", lambda t: F.upper(t) != t),
            "_but": F.array_position("_low", "but"),
            "_base": F.transform("_low", lambda w: F.coalesce(F.element_at(lex, w), F.lit(0.0))),
            "_bangs": F.least(F.lit(4), F.size(F.split(F.col(text), "!")) - 1),
        }
    )
    low, raw, base, but_pos = F.col("_low"), F.col("_raw"), F.col("_base"), F.col("_but")

    def token_value(b, i):
        t = F.element_at(raw, i + 1)
        sign = F.signum(b)
        prev1 = F.coalesce(F.when(i >= 1, F.element_at(low, i)), F.lit(""))
        boost = (
            F.when(F.array_contains(boo, prev1), F.lit(BOOST) * sign)
            .when(F.array_contains(dam, prev1), F.lit(-BOOST) * sign)
            .otherwise(F.lit(0.0))
        )
        caps = F.when(F.col("_mixed") & (F.upper(t) == t) & (F.lower(t) != t), F.lit(CAPS_BOOST) * sign).otherwise(0.0)
        v = b + boost + caps
        window = F.slice(low, F.greatest(F.lit(1), i - 2), F.least(i, F.lit(3)))
        v = F.when((i >= 1) & F.arrays_overlap(window, neg), v * F.lit(NEGATION_SCALE)).otherwise(v)
        contrast = (
            F.when(but_pos == 0, F.lit(1.0))
            .when((i + 1) < but_pos, F.lit(0.5))
            .when((i + 1) > but_pos, F.lit(1.5))
            .otherwise(F.lit(1.0))
        )
        return F.when(b != 0, v * contrast).otherwise(F.lit(0.0))

    s = F.aggregate(F.transform(base, token_value), F.lit(0.0), lambda acc, x: acc + x)
    tmp = tmp.withColumn("_s", s)
    sv, bangs = F.col("_s"), F.col("_bangs")
    total = F.when(sv > 0, sv + bangs * EXCLAMATION_BOOST).when(sv < 0, sv - bangs * EXCLAMATION_BOOST).otherwise(sv)
    score = total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA))
    result = F.when(F.col(text).isNotNull(), F.when(F.size(low) == 0, F.lit(0.0)).otherwise(score))
    return tmp.withColumn(out, result).drop("_raw", "_low", "_mixed", "_but", "_base", "_bangs", "_s")
