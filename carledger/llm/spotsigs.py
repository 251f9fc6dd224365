"""Document fingerprints from what follows common words (SpotSigs).

Common words are spread evenly over natural text and hardly occur in menus or
lists. Each run of them is an anchor, and the chain of content words after it
a signature (Theobald et al., "SpotSigs", 2008). Words too far from an anchor
start chains of their own, so that every part of a text counts. A fingerprint
is the set of a text's signatures; two are alike as far as these sets overlap.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = "the a is of der die das und le la les des el los las que".split()
CHAIN_WORDS = 3


def with_signatures(docs: DataFrame, text: str, name: str, common_words: list[str] = COMMON_WORDS,
                    chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Add the sorted set of hashed signatures of the text column ``text`` as column ``name``.

    Words are runs of letters and digits in lower case; content words are those
    not in ``common_words``. The text's start and each run of common words are
    anchors. A signature is a chain of ``chain_words`` content words, running on
    past further anchors. One starts after each anchor and at each word that the
    chain of the anchor before it doesn't reach. A text without content words
    has none.
    """
    words = F.concat(F.lit(" | "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    common = rf" +(?:{'|'.join(sorted(set(common_words)))})(?= )"
    # "|" marks the word after an anchor and "~" the further words of its chain.
    marked = F.rtrim(F.regexp_replace(F.regexp_replace(words, common, " |"), r" [ |]*\| +", " |"), F.lit(" |"))
    for _ in range(chain_words - 1):
        marked = F.regexp_replace(marked, r"([|~][^ ]+ )(?=[^|~])", "$1~")
    # Each start is given a copy of its chain, without marks, on a line of its own; then the words themselves go.
    chain = r" (?=[|]?([^~| ][^ ]*)" + r"(?: [|~]?([^ ]+))?" * (chain_words - 1) + ")"
    copied = F.regexp_replace(marked, chain, "\n" + " ".join(f"${i}" for i in range(1, chain_words + 1)) + "\t")
    chains = F.array_remove(F.split(F.substring(copied, 2, (1 << 31) - 1), r"\t[^\n]*\n?"), "")
    return docs.withColumn(name, F.sort_array(F.array_distinct(F.transform(chains, lambda s: F.hash(s)))))


def as_text(found) -> F.Column:
    """The set as one string, eight hex digits a signature."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(one, other, least: float = 0.0) -> F.Column:
    """Jaccard similarity of two signature sets; what is under ``least`` may be given as 0.

    The shorter set over the longer bounds the result from above. So with a
    threshold, sets whose lengths are too far apart are told apart without
    comparing their members. Two empty sets are alike.
    """
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(longer == 0, 1.0).when(shorter < least * longer, 0.0)
            .otherwise(shared / (shorter + longer - shared)).cast("double"))
