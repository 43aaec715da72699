"""Document fingerprints as Merkle trees, in built-in functions only and without a shuffle.

Paragraphs end at `\\n`. They form sections, and the sections form the root. A section ends with an
empty paragraph, or with one whose digest happens to start with 0 or 1. Its end so depends on
content alone, and an insertion leaves all sections but its own as they were. The leaves under a
paragraph are its sentences, so an edit can be located even in a text without line breaks.

Equal texts have equal roots. Where the roots differ, the comparison descends level by level, and
sets aside whole every section and paragraph that has an equal digest on the other side.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column
from tillbook.llm.expressions import array_sum, let, running_totals, runs
from tillbook.operators.joins import lookup_join

_SECTION_BOUNDARY_THRESHOLD = "2"
# The one blank after a closing mark. Matching the blank first saves a look back at every letter.
_SENTENCE_BOUNDARY_PATTERN = " (?<=[.!?] )"


def merkle_tree(text: ColumnOrName) -> Column:
    """A text's `root` and its `sections`, which hold `paragraphs`, which hold `sentences`.

    Each has a `digest`, SHA-256 in hexadecimal. Paragraphs and sentences also have a `start` and an
    `end` in the text, in code points, with the end and the separator after it excluded. A null text
    counts as empty, which is one empty paragraph, and bytes that are not UTF-8 count as U+FFFD. The
    cost is nearly linear in the length of the text, however many paragraphs it has.
    """

    def section(paragraphs: Column) -> Column:
        digest = _digest("section", F.array_join(paragraphs["digest"], ""))
        return F.struct(digest.alias("digest"), paragraphs.alias("paragraphs"))

    def tree(sections: Column) -> Column:
        root = _digest("root", F.array_join(sections["digest"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    def ends_section(last: Column, _: Column) -> Column:
        return (last["start"] == last["end"]) | (
            last["digest"] < _SECTION_BOUNDARY_THRESHOLD
        )

    paragraphs = _split_into_nodes(
        F.coalesce(text, F.lit("")), "\n", F.lit(0), _build_paragraph_node
    )
    return let(F.transform(runs(paragraphs, ends_section), section), tree)


def compare_trees(old: ColumnOrName, new: ColumnOrName) -> Column:
    """The struct `equal`, `likeness`, `removed`, `added` for two stored trees; null if one is null.

    `removed` and `added` hold the `start` and `end` of each sentence that the other text lacks.
    If a sentence stands more often in one text, its last copies in the differing branches are the
    surplus. `likeness` is the share of both texts that is in neither list. It is 1 for equal texts,
    and also where paragraphs or sentences were only moved.
    """
    old, new = as_column(old), as_column(new)
    equal = old["root"] == new["root"]

    def places(sentences: Column) -> Column:
        return F.transform(sentences, lambda sentence: sentence.dropFields("digest"))

    def summary(sides: Column) -> Column:
        edited = array_sum(
            F.transform(F.flatten(sides), lambda at: at["end"] - at["start"] + 1)
        )
        return F.struct(
            equal.alias("equal"),
            (1 - edited / (_text_length(old) + _text_length(new))).alias("likeness"),
            sides[0].alias("removed"),
            sides[1].alias("added"),
        )

    sides = F.array(
        *[F.when(equal, F.array()).otherwise(tree["sections"]) for tree in (old, new)]
    )
    sides = _diff_nodes(sides, lambda sections: F.flatten(sections["paragraphs"]))
    sides = _diff_nodes(sides, lambda paragraphs: F.flatten(paragraphs["sentences"]))
    return F.when(equal.isNotNull(), let(_diff_nodes(sides, places), summary))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each row's `doc_id` and `tree`, even if repeated or null. Other columns are ignored."""
    return docs.select("doc_id", merkle_tree("text").alias("tree"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two results of `fingerprint_documents`, such as two crawls, without their texts.

    Each pair of rows with the same `doc_id` gives the id and the fields of `compare_trees`. Null
    ids, ids on one side only and empty tables give nothing.
    """
    versions = lookup_join(
        new.toDF("doc_id", "new"), old.toDF("doc_id", "old"), ["doc_id"]
    )
    return versions.select("doc_id", F.inline(F.array(compare_trees("old", "new"))))


def _digest(level: str, content: Column) -> Column:
    """The level is hashed too, so that no paragraph can pose as a section or a root."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _split_into_nodes(
    text: Column,
    separator: str,
    start: Column,
    node: Callable[[Column, Column, Column], Column],
) -> Column:
    """Cut a text that begins at `start` at single characters; a `node` for each part and place."""

    def placed(part: Column, reach: Column) -> Column:
        end = start + reach - 1
        return node(part, end - F.length(part), end)

    def nodes(parts: Column) -> Column:
        reaches = running_totals(F.transform(parts, lambda part: F.length(part) + 1))
        return F.zip_with(parts, reaches, placed)

    return let(F.split(text, separator), nodes)


def _build_paragraph_node(text: Column, start: Column, end: Column) -> Column:
    def over(sentences: Column) -> Column:
        return F.struct(
            _digest("paragraph", F.array_join(sentences["digest"], "")).alias("digest"),
            start.alias("start"),
            end.alias("end"),
            sentences.alias("sentences"),
        )

    return let(
        start,
        lambda first: let(
            _split_into_nodes(
                text, _SENTENCE_BOUNDARY_PATTERN, first, _build_sentence_node
            ),
            over,
        ),
    )


def _build_sentence_node(text: Column, start: Column, end: Column) -> Column:
    digest = _digest("sentence", text)
    return F.struct(digest.alias("digest"), start.alias("start"), end.alias("end"))


def _text_length(tree: Column) -> Column:
    """The length of the text, with a line break after its last paragraph too."""
    last_section = F.element_at(tree["sections"], -1)
    return F.element_at(last_section["paragraphs"], -1)["end"].cast("long") + 1


def _diff_nodes(sides: Column, descend: Callable[[Column], Column]) -> Column:
    """For each of two arrays of nodes, what `descend` makes of those that the other lacks."""

    def both(nodes: Column) -> Column:
        return F.transform(
            nodes,
            lambda own, side: descend(_find_unmatched_nodes(own, nodes[1 - side])),
        )

    return let(sides, both)


def _find_unmatched_nodes(own: Column, other: Column) -> Column:
    """The nodes of `own`, in order, left after pairing them off with equal ones of `other`."""

    def entries(nodes: Column, is_own: bool) -> Column:
        def entry(node: Column, place: Column) -> Column:
            place = place if is_own else F.lit(-1)
            return F.struct(node["digest"].alias("digest"), place.alias("place"))

        return F.transform(nodes, entry)

    def surplus(equals: Column) -> Column:
        partners = F.size(F.filter(equals, lambda entry: entry["place"] < 0))
        return F.slice(equals["place"], 2 * partners + 1, F.size(equals))

    by_digest = F.sort_array(F.concat(entries(own, True), entries(other, False)))
    places = F.flatten(
        F.transform(runs(by_digest, lambda a, b: a["digest"] != b["digest"]), surplus)
    )
    return F.transform(F.sort_array(places), lambda place: own[place])
