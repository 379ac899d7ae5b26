"""Skill enrichment of pending postings: tag, merge the pairs, set the flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laborlake.operators import merge, staging, tagging

APPEND = "append"
REPLACE = "replace"


def enrich(
    raw: DataFrame,
    pairs: DataFrame,
    terms: tagging.Terms,
    mode: str = APPEND,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tag the pending postings and merge their tags into the stored pairs.

    Returns (new pairs, new raw postings with pending flags set, the new
    tags alone). In ``append`` mode the result is the set union of the stored
    pairs and the new tags, so old pairs of re-tagged postings stay; in
    ``replace`` mode every stored pair of a pending posting is dropped first.
    Every pending posting is flagged parsed, also when it has no skill.
    """
    pending = staging.pending_postings(raw)
    tags = tagging.tag_phrases(pending, terms)
    if mode == APPEND:
        new_pairs = merge.insert_if_absent(pairs, tags)
    elif mode == REPLACE:
        new_pairs = merge.replace_for_keys(pairs, pending, tags)
    else:
        raise ValueError(f"unknown enrichment mode: {mode}")
    return new_pairs, merge.mark_parsed(raw), tags
