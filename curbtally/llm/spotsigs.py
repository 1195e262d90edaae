"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008), in SQL functions alone.

Articles and auxiliary verbs are dense in prose and rare in menus, lists and advertisements. The content words that
follow them therefore describe what a page says and ignore what surrounds it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.copies import DistinctTexts
from curbtally.llm.linking import jaccard, link_similar
from curbtally.llm.tables import readable

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be has have "
    "der das ein eine ist sind "
    "le la les un une est sont "
    "el los las una es son"
).split()
# Other common words of these languages, which a chain passes over.
STOP_WORDS = (
    "and as at by for from in it of on or that this to with "
    "als auf dem den des die für im mit nicht sich und von zu "
    "au avec dans de du en et par pas pour que qui sur "
    "al con del no para por se su y"
).split()


def spot_signatures(
    text: Column | str = "text",
    *,
    chain_length: int = 3,
    distance: int = 1,
    reach: int = 12,
    anchors: Collection[str] = ANCHORS,
    fillers: Collection[str] = STOP_WORDS,
) -> Column:
    """The sorted set of a whole text's signatures, which is never empty. Case and punctuation do not count.

    A signature is the 64-bit hash of an anchor and the ``chain_length`` content words after it, each ``distance``
    content words from the last; the end of the text may cut a chain short. A word with no anchor within ``reach``
    words on either side starts a chain too, in which every word counts. So a short menu beside prose is ignored, a
    long stretch without anchors is described, and an edit changes only the signatures near it. A text without words
    is its own one signature, and null is the empty text.
    """
    common = sorted({*anchors, *fillers})

    def chain(anchor: Column, words: Column, first: Column) -> Column:
        return F.xxhash64(
            anchor,
            *(
                F.get(words, first + (link + 1) * distance - 1)
                for link in range(chain_length)
            ),
        )

    def of_words(words: Column) -> Column:
        def spots(content: Column) -> Column:
            places = F.array_compact(
                F.transform(words, lambda word, place: F.when(word.isin(common), place))
            )

            def spot(place: Column, common_before: Column) -> Column:
                return F.when(
                    words[place].isin(*anchors),
                    chain(words[place], content, place - common_before),
                )

            return F.array_compact(F.transform(places, spot))

        def between(before: Column, after: Column) -> Column:
            first = before + reach + 1
            last = after - reach - 1
            chains = F.transform(
                F.sequence(first, last),
                lambda place: chain(words[place], words, place + 1),
            )
            return F.when(first <= last, chains)

        def out_of_reach(places: Column) -> Column:
            gaps = F.concat(F.array(F.lit(-reach - 1)), places), F.concat(
                places, F.array(F.size(words) + reach)
            )
            return F.flatten(F.array_compact(F.zip_with(*gaps, between)))

        anchor_places = F.array_compact(
            F.transform(words, lambda word, place: F.when(word.isin(*anchors), place))
        )
        anchored = _bind_once(F.filter(words, lambda word: ~word.isin(common)), spots)
        found = F.array_union(anchored, _bind_once(anchor_places, out_of_reach))
        return F.when(F.size(words) > 0, found).otherwise(
            F.array(F.xxhash64(readable(text)))
        )

    words = F.regexp_extract_all(F.lower(readable(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(_bind_once(words, of_words))


def fingerprint(signatures: Column | str) -> Column:
    """`spot_signatures` as a string: hexadecimal numbers with spaces between them."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def likeness(
    first: Column | str, second: Column | str, at_least: float = 0.0
) -> Column:
    """The Jaccard similarity of two `spot_signatures`; 0 without a look at them if their lengths rule out so much."""
    sizes = F.size(first), F.size(second)
    return F.when(
        F.least(*sizes) / F.greatest(*sizes) >= at_least, jaccard(first, second)
    ).otherwise(0.0)


def fingerprint_classes(
    documents: DataFrame, threshold: float = 0.8, signatures: Column | None = None
) -> DataFrame:
    """Each document's ``doc_id``, ``class_id`` and ``class_size``; a class is linked by likeness of ``threshold``.

    Signature sets are partitioned by length and indexed by their rarest members, and only those that the bounds of
    `link_similar` leave are compared. The result is exact. A class is named after its least ``doc_id``, which is null
    if it has only null ids. Every row counts, repeated ones too, null and empty texts form one class, other columns
    are ignored, and no documents give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = DistinctTexts.of(
        documents, spot_signatures() if signatures is None else signatures
    )
    classes = link_similar(
        texts.items.select("item", F.col("sketch").alias("elements")), threshold
    )
    return texts.members(classes).select("doc_id", "class_id", "class_size")


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, and not again for every element that a lambda looks at."""
    return F.transform(F.array(value), use)[0]
