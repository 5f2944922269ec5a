"""Document fingerprints that tell whether and where two texts differ.

A fingerprint is a Merkle tree over a text.  The hashes of its paragraphs are the
leaves, each section (a line of the text) hashes those of its paragraphs, and the
root hashes those of the sections.  Equal roots mean equal texts; where they
differ, only sections with different hashes need a look at their paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A paragraph ends with its sentence, or at the first space or mark after this many
# characters.  As these stand at uneven distances, an insertion moves only a few ends.
PARAGRAPH_CHARS = 48
_PARAGRAPH = rf"[^.!?]{{0,{PARAGRAPH_CHARS}}}[.!?]+|[^.!?]{{{PARAGRAPH_CHARS},}}?[\s\p{{P}}]+|.+"
_DIGITS = 16


def _node(content: Column) -> Column:
    return F.substr(F.md5(content), F.lit(1), F.lit(_DIGITS))


def fingerprint(text: Column) -> Column:
    """The tree as text: the root, then ``/section:paragraph,paragraph`` for every section.

    The root has 64 hexadecimal digits, all other nodes 16; each is the hash of its
    children as they are written here.  A null text counts as empty.
    """

    def section(line: Column) -> Column:
        leaves = F.array_join(F.transform(F.regexp_extract_all(line, F.lit(f"(?s){_PARAGRAPH}"), F.lit(0)), _node), ",")
        # An array of one element gives the leaves a name, so they are made once.
        return F.transform(F.array(leaves), lambda own: F.concat(_node(own), F.lit(":"), own))[0]

    def tree(sections: Column) -> Column:
        nodes = F.array_join(F.transform(sections, lambda s: F.substr(s, F.lit(1), F.lit(_DIGITS))), ",")
        return F.concat(F.sha2(nodes, 256), F.lit("/"), F.array_join(sections, "/"))

    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(F.array(F.transform(lines, section)), tree)[0]


def paragraphs(tree: Column) -> Column:
    """The paragraph hashes of a fingerprint, or of one of its sections."""
    return F.regexp_extract_all(tree, F.lit(f"[:,]([0-9a-f]{{{_DIGITS}}})"), F.lit(1))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct paragraphs that two fingerprints have in common: 1 for equal texts, 0 for nothing shared."""
    a, b = F.array_distinct(paragraphs(one)), F.array_distinct(paragraphs(other))
    shared = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.when(one == other, 1.0).otherwise(shared)


def changed_paragraphs(before: Column, after: Column) -> Column:
    """(section, paragraph) numbers, from 0, of the paragraphs of ``after`` that are new since ``before``.

    Sections with a known hash are skipped without a look at their paragraphs.
    """
    sections = F.slice(F.split(after, "/"), F.lit(2), F.size(F.split(after, "/")) - 1)
    known_sections, known = F.regexp_extract_all(before, F.lit(f"/([0-9a-f]{{{_DIGITS}}})"), F.lit(1)), paragraphs(before)

    def new(section: Column, number: Column) -> Column:
        leaves = F.transform(paragraphs(section), lambda p, k: F.struct(number.alias("section"), k.alias("paragraph"), p.alias("hash")))
        unknown = F.filter(leaves, lambda leaf: ~F.array_contains(known, leaf["hash"]))
        return F.when(F.array_contains(known_sections, F.substring_index(section, ":", 1)), F.slice(unknown, 1, 0)).otherwise(unknown)

    return F.transform(F.flatten(F.transform(sections, new)), lambda leaf: leaf.dropFields("hash"))
