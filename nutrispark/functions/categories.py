"""Mapping product category tags onto the reference category vocabulary."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutrispark.catalog import tag_to_category


def vocabulary_map() -> Column:
    """The vocabulary as a literal ``map<tag, category>``; constant-folded once per query."""
    vocab = tag_to_category()
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(vocab.items())))


def mapped_tags(tags: Column) -> Column:
    """Categories of the tags found in the vocabulary (exact match), in tag order."""
    vocab = vocabulary_map()
    return F.array_compact(F.transform(tags, lambda t: F.try_element_at(vocab, t)))


def first_mapped_category(tags: Column) -> Column:
    """Category of the first tag, in array order, that the vocabulary knows; null if none."""
    return F.get(mapped_tags(tags), 0)


def in_vocabulary(tag: Column) -> Column:
    return F.try_element_at(vocabulary_map(), tag).isNotNull()
