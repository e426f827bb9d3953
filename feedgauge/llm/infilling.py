"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train models to infill text.

Each text is split at unit boundaries into a prefix, middle and suffix, and the middle is moved to the end. The split
points and form are derived from a hash of the document id, so they are deterministic across reruns and task retries.

Each Arrow batch is processed with vectorized ``pyarrow.compute`` calls: texts are split into lists of units, the lists
are flattened with their parent indices, and each segment's units are filtered by position, regrouped into lists and
concatenated. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from feedgauge.llm.arrays import (
    to_binary_array,
    to_utf8_buffer,
    to_list_array,
    split_text_batches,
)
from feedgauge.llm.tasks import Batches, map_batches
from feedgauge.llm.text import select_id_and_text

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Number of hex digits taken from a single SHA-256 digest for each pseudorandom draw.
DRAW_DIGITS = 8

_EXAMPLE_SCHEMA = "doc_id long, units long, form string, prefix_chars long, middle_chars long, text string"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. ``percent`` of texts are transformed, and ``suffix_first_percent`` of those put the suffix first.

    A unit ends after each ``unit_end`` delimiter and at the end of the text. An empty delimiter splits by code point.
    The three marks are sentinel tokens that precede the segments. They must not overlap, or texts cannot be restored.
    """

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50
    unit_end: str = "\n"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("a share must be from 0 to 100 percent")
        has_nested = any(left in right for left, right in permutations(self.marks, 2))
        pairs = product(self.marks, repeat=2)
        if has_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(f"the marks {self.marks} can overlap")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _flatten_units(units: pa.ListArray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the flattened units, the index of each unit's parent text, and its position within that text."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    return (
        flat,
        parents,
        pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets, parents)),
    )


def _gather_units(
    flat: pa.Array, parents: pa.Array, mask: pa.Array, num_texts: int
) -> pa.ListArray:
    """Group the units selected by ``mask`` into one list per text. Lists may be empty."""
    return to_list_array(
        pc.filter(flat, mask),
        np.bincount(pc.filter(parents, mask).to_numpy(), minlength=num_texts),
    )


def _split_units(texts: pa.Array, delimiter: str) -> pa.ListArray:
    """Split each text into a list of non-empty units that concatenate back to the original."""
    if not delimiter:
        data = to_utf8_buffer(texts)[0]
        starts = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        return to_list_array(
            to_binary_array(data, starts).view(pa.string()),
            pc.utf8_length(texts).to_numpy(),
        )
    parts = pc.split_pattern(texts, delimiter)
    flat, parents, ordinals = _flatten_units(parts)
    is_last = pc.equal(
        pc.add(ordinals, 1), pc.take(pc.list_value_length(parts), parents)
    )
    units = pc.binary_join_element_wise(flat, pc.if_else(is_last, "", delimiter), "")
    return _gather_units(units, parents, pc.not_equal(units, ""), len(texts))


def _rearrange_batches(batches: Batches, settings: InfillingConfig) -> Batches:
    for batch in split_text_batches(batches):
        texts, form = batch["text"].cast(pa.string()), batch["form"]
        units = _split_units(texts, settings.unit_end)
        counts = pc.list_value_length(units).cast(pa.int64())
        split_points = [
            batch[column].to_numpy() % (counts.to_numpy() + 1)
            for column in ("one_cut", "other_cut")
        ]

        flat, parents, ordinals = _flatten_units(units)
        in_prefix = pc.less(
            ordinals, pc.take(pc.min_element_wise(*split_points), parents)
        )
        in_suffix = pc.greater_equal(
            ordinals, pc.take(pc.max_element_wise(*split_points), parents)
        )
        masks = in_prefix, in_suffix, pc.invert(pc.or_(in_prefix, in_suffix))
        prefix, suffix, middle = (
            pc.binary_join(_gather_units(flat, parents, mask, len(texts)), "")
            for mask in masks
        )

        tagged_prefix, tagged_suffix, tagged_middle = zip(
            settings.marks, (prefix, suffix, middle)
        )
        is_plain = pc.equal(form, PLAIN)
        rearranged = pc.if_else(
            pc.equal(form, SUFFIX_FIRST),
            pc.binary_join_element_wise(
                *tagged_suffix, *tagged_prefix, *tagged_middle, ""
            ),
            pc.binary_join_element_wise(
                *tagged_prefix, *tagged_suffix, *tagged_middle, ""
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "units": counts,
                "form": form,
                "prefix_chars": pc.if_else(
                    is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
                ),
                "middle_chars": pc.if_else(
                    is_plain, None, pc.utf8_length(middle).cast(pa.int64())
                ),
                "text": pc.if_else(is_plain, texts, rearranged),
            }
        )


def fill_in_middle(
    docs: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, number of ``units``, ``form`` and transformed ``text``.

    The ``psm`` form is prefix, suffix, middle, each preceded by its sentinel; ``spm`` swaps the first two. Both report
    ``prefix_chars`` and ``middle_chars`` in code points. If the split points are equal, the middle is empty. A text
    stays ``plain``, with both lengths null, if it is not sampled, is empty or contains a sentinel.

    Null text is treated as empty. A very long text is transformed in full, in its own batch. Rows with the same id,
    including null, get the same random draws. Other columns are ignored. Empty input returns no rows.
    """
    digest = sha2(concat_ws("", lit(f"{settings.seed}:"), "doc_id"), 256)
    text = col("text")
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        conv(substring(digest, DRAW_DIGITS * i + 1, DRAW_DIGITS), 16, 10).cast("long")
        for i in range(4)
    )
    has_sentinel = greatest(*(text.contains(sentinel) for sentinel in settings.marks))
    form = (
        when(
            (text == "") | (sample_draw % 100 >= settings.percent) | has_sentinel, PLAIN
        )
        .when(order_draw % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    prepared = select_id_and_text(docs).withColumns(
        {"one_cut": split_draw_a, "other_cut": split_draw_b, "form": form}
    )
    return map_batches(prepared, _rearrange_batches, _EXAMPLE_SCHEMA, settings=settings)


def restore_text(settings: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from ``fill_in_middle`` output, using only the ``text`` and ``form`` columns."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index("text", closing, 1), opening, -1)

    prefix, suffix, middle = settings.marks
    infill = substring_index("text", middle, -1)
    return (
        when(
            col("form") == PREFIX_FIRST,
            concat(
                extract_between(prefix, suffix), infill, extract_between(suffix, middle)
            ),
        )
        .when(
            col("form") == SUFFIX_FIRST,
            concat(
                extract_between(prefix, middle), infill, extract_between(suffix, prefix)
            ),
        )
        .otherwise(col("text"))
    )
