"""Finding secrets in texts, and linking the parts of a credential, with SQL functions alone.

Some patterns are secrets wherever they stand. Others, such as a user name, a short password or an
address, are everyday text unless the rest of a credential stands beside them. These weak candidates
are reported only if an interval join finds a complementary part nearby in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from streamgauge.llm.frames import texts_with_id, store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A pattern whose one capturing group ends the match and holds a part of a credential.

    Matches are taken leftmost and without overlap. Those whose part has fewer than ``min_length``
    characters are then dropped.
    """

    kind: str
    role: str | None
    pattern: str
    min_length: int = 0
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    Detector("hex", SECRET, r"([0-9a-f]{16,})"),
    Detector(
        "login",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|account|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        weak=True,
    ),
    Detector(
        "key",
        SECRET,
        r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""(?:(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}|://)([^\s"'<>,;]{{2,}}[A-Za-z0-9/])""",
        weak=True,
    ),
)
# A blank line or a heading such as [staging] opens a new scope.
_SCOPE_DETECTOR = Detector(
    "scope", None, r"\n[\x20\t\r]*+(\n|\[[^\]\n]{1,80}+\](?=[\x20\t\r]*+\n))"
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 256
) -> DataFrame:
    """For each document ``doc_id`` and its ``spans``, which are empty if nothing is found.

    A span has ``kind``, ``role``, ``start`` and ``end`` in code points from 0 and without the end,
    and ``linked``. It is linked if a complementary part starts at most ``reach`` code points away
    in the same scope without overlapping it: a secret for an identifier or an endpoint, and either
    of those for a secret. A weak candidate is reported only if it is linked and no other span
    covers the very same characters. Spans are ordered by start and then as their detectors are.

    ``match_start`` is where the whole match begins, such as the name that a secret is assigned to.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    texts = texts_with_id(docs)
    candidates = store(_find_candidates(texts, detectors), "secret-candidates")
    keys = ["doc_id", "detector", "start"]
    linked = _find_paired_candidates(candidates, reach).select(
        *keys, lit(True).alias("linked")
    )
    same_characters = Window.partitionBy("doc_id", "start", "end").orderBy(
        "weak", "detector"
    )
    reported = (
        candidates.join(linked, keys, "left")
        .fillna({"linked": False})
        .filter(~col("weak") | col("linked"))
        .withColumn("is_first", row_number().over(same_characters) == 1)
        .filter(~col("weak") | col("is_first"))
    )
    span = struct("kind", "role", "start", "end", "linked", "match_start").alias("span")
    in_order = sort_array(collect_list(struct("start", "detector", span)))["span"]
    spans = reported.groupBy("doc_id").agg(in_order.alias("spans"))
    found = texts.select("doc_id").distinct().join(spans, "doc_id", "left")
    return found.withColumn("spans", coalesce("spans", array()))


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """One row per match, with its place and the number of its scope."""
    scanned = (*detectors, _SCOPE_DETECTOR)
    matches = texts.select(
        "doc_id",
        posexplode(array(*map(_match_lengths, scanned))).alias("detector", "matches"),
    ).select("doc_id", "detector", posexplode("matches").alias("ordinal", "match"))
    matches = matches.repartition("doc_id").dropDuplicates(
        ["doc_id", "detector", "ordinal"]
    )

    def setting(name: str) -> Column:
        return lit([getattr(detector, name) for detector in scanned])[col("detector")]

    same_pattern = Window.partitionBy("doc_id", "detector").orderBy("ordinal")
    same_text = Window.partitionBy("doc_id").orderBy("start")
    is_scope = col("detector") == len(detectors)
    return (
        matches.withColumn("end", F.sum("match.consumed").over(same_pattern))
        .withColumn("start", col("end") - col("match.length"))
        .withColumn("match_start", col("end") - col("match.matched"))
        .filter(col("match.length") >= setting("min_length"))
        .withColumn("scope", count_if(is_scope).over(same_text))
        .filter(~is_scope)
        .withColumns({name: setting(name) for name in ("kind", "role", "weak")})
        .drop("ordinal", "match")
    )


def _match_lengths(detector: Detector) -> Column:
    """For each match, the lengths of its part, of itself and of all text since the match before.

    SQL functions give no positions, but the running sum of the last is where each match ends.
    """
    parts = regexp_extract_all("text", lit(detector.pattern), 1)
    wholes = regexp_extract_all("text", lit(detector.pattern), 0)
    stretches = regexp_extract_all("text", lit(rf"\G(?s:.*?)(?:{detector.pattern})"), 0)

    def sizes(found: Column) -> Column:
        texts = {"length": found, "matched": wholes, "consumed": stretches}
        return arrays_zip(
            *(transform(t, length).alias(name) for name, t in texts.items())
        )

    # Bound to a name, the parts are found once, and only a text with a match is scanned again.
    return transform(array(parts), lambda found: when(size(found) > 0, sizes(found)))[0]


def _find_paired_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """The candidates with a complementary part in reach, joined on stretches of that length."""
    stretch = floor(col("start") / reach)
    own = candidates.withColumn("stretch", stretch).alias("own")
    near = candidates.withColumn("stretch", explode(sequence(stretch - 1, stretch + 1)))
    conditions = [
        *(
            col(f"own.{key}") == col(f"near.{key}")
            for key in ("doc_id", "scope", "stretch")
        ),
        F.abs(col("own.start") - col("near.start")) <= reach,
        (col("own.role") == SECRET) != (col("near.role") == SECRET),
        (col("own.end") <= col("near.start")) | (col("near.end") <= col("own.start")),
    ]
    return own.join(near.alias("near"), conditions, "left_semi")
