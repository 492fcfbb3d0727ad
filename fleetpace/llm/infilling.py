"""Fill-in-the-middle (FIM) transformation for training a model to infill text.

Each text is split at two random positions and the middle span is moved to the end. See Bavarian
et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Split positions are
sampled as character, word or line indices. A boundary set over a batch of UTF-8 texts
(:mod:`fleetpace.llm.boundaries`) uses rank to count each text's units and select to convert both
indices to byte offsets. The UDF returns offsets rather than text, and no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import get_string_buffers, text_chunk_slices
from fleetpace.llm.boundaries import BoundarySet
from fleetpace.llm.columns import columns_except, text_or_empty
from fleetpace.llm.shipping import distribute_code

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_CHUNK_BYTES = 1 << 20
_ADDED_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


def _character_starts(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.roll(is_whitespace, 1) & ~is_whitespace


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == 0x0A, 1)


# Functions that mark each unit's first byte. Words include trailing whitespace, lines the newline.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": _character_starts,
    "word": _word_starts,
    "line": _line_starts,
}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of texts, splitting on ``unit`` boundaries (see ``UNITS``).

    Of those, ``suffix_first_percent`` use suffix-prefix-middle (SPM) order and the rest use
    prefix-suffix-middle (PSM). Each span is preceded by its sentinel. All randomness comes from the
    SHA-256 of ``seed:doc_id``, so results are deterministic. Vary the seed to resample each epoch.
    """

    percent: int = 90
    suffix_first_percent: int = 50
    unit: str = "character"
    seed: int = 0
    prefix_sentinel: str = "<P>"
    suffix_sentinel: str = "<S>"
    middle_sentinel: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percent and suffix_first_percent must be from 0 to 100")
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {', '.join(UNITS)}")
        nested = (a in b for a, b in permutations(self._sentinels, 2))
        pairs = product(self._sentinels, repeat=2)
        overlapping = (b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a)))
        if any(nested) or any(overlapping):
            raise ValueError(
                "sentinels must not overlap, or an output could be read in two ways"
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite these columns on a DataFrame with ``doc_id`` and ``text``.

        * ``n``: the number of units in the text.
        * ``form``: ``psm``, ``spm``, or ``plain`` if the text is unchanged.
        * ``prefix_chars``, ``middle_chars``: span lengths in code points; null if plain.
        * ``output``: the training text.

        Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Any
        span may be empty, including the middle if both split points coincide. Long texts are split
        whole, without chunking. A null id is hashed as an empty string, rows with the same id get
        the same random values, and empty input produces empty output.
        """
        distribute_code(documents.sparkSession)
        find_starts = UNITS[self.unit]

        @F.arrow_udf("n long, first int, second int")
        def split_offsets_udf(
            texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array
        ) -> pa.Array:
            return _compute_split_offsets(
                texts, np.stack([rand_a, rand_b]), find_starts
            )

        hash_key = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        hex_chunks = (F.substring("digest", 1 + 8 * i, 8) for i in range(4))
        rand_a, rand_b, rand_fim, rand_spm = (
            F.conv(x, 16, 10).cast("long") for x in hex_chunks
        )
        row = F.struct(*columns_except(documents, *_ADDED_COLUMNS)).alias("row")
        form = self._form(F.col("text"), rand_fim, rand_spm).alias("form")
        with_offsets = documents.select(
            row, text_or_empty().alias("text"), F.sha2(hash_key, 256).alias("digest")
        ).select(
            "row", "text", form, split_offsets_udf("text", rand_a, rand_b).alias("cut")
        )

        data = F.col("text").cast("binary")
        first = F.col("cut.first")
        second = F.col("cut.second")
        prefix, middle, suffix = (
            F.substring(data, start + 1, end - start).cast("string")
            for start, end in (
                (F.lit(0), first),
                (first, second),
                (second, F.length(data)),
            )
        )
        prefix_cols = [F.lit(self.prefix_sentinel), prefix]
        suffix_cols = [F.lit(self.suffix_sentinel), suffix]
        middle_cols = [F.lit(self.middle_sentinel), middle]
        form = F.col("form")
        output = (
            F.when(
                form == PREFIX_FIRST, F.concat(*prefix_cols, *suffix_cols, *middle_cols)
            )
            .when(
                form == SUFFIX_FIRST, F.concat(*suffix_cols, *prefix_cols, *middle_cols)
            )
            .otherwise(F.col("text"))
        )
        return with_offsets.select(
            "row.*",
            "cut.n",
            form,
            F.when(form != PLAIN, F.length(prefix)).cast("long").alias("prefix_chars"),
            F.when(form != PLAIN, F.length(middle)).cast("long").alias("middle_chars"),
            output.alias("output"),
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an ``output`` of the given ``form``."""
        context = F.substring_index(output, self.middle_sentinel, 1)
        prefix, suffix = (
            F.substring_index(F.substring_index(context, start_token, -1), end_token, 1)
            for start_token, end_token in permutations(
                (self.prefix_sentinel, self.suffix_sentinel)
            )
        )
        middle = F.substring_index(output, self.middle_sentinel, -1)
        return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))

    @property
    def _sentinels(self) -> tuple[str, str, str]:
        return self.prefix_sentinel, self.suffix_sentinel, self.middle_sentinel

    def _form(self, text: Column, rand_fim: Column, rand_spm: Column) -> Column:
        is_plain = (text == "") | (rand_fim % 100 >= self.percent)
        for sentinel in self._sentinels:
            is_plain |= text.contains(sentinel)
        is_suffix_first = rand_spm % 100 < self.suffix_first_percent
        return (
            F.when(is_plain, PLAIN)
            .when(is_suffix_first, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST)
        )


def _compute_split_offsets(
    texts: pa.Array,
    random_values: np.ndarray,
    find_starts: Callable[[np.ndarray], np.ndarray],
) -> pa.StructArray:
    """Return each text's unit count and the two byte offsets for its ``random_values`` column."""
    unit_counts = np.empty(len(texts), np.int64)
    offsets = np.empty(random_values.shape, np.int32)
    for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
        data, bounds = get_string_buffers(texts[chunk])
        is_boundary = np.append(find_starts(data), True)
        is_boundary[bounds] = True
        boundaries = BoundarySet.of(is_boundary)
        ranks = boundaries.rank(bounds)
        unit_counts[chunk] = np.diff(ranks)
        split_indices = np.sort(
            random_values[:, chunk] % (unit_counts[chunk] + 1), axis=0
        )
        offsets[:, chunk] = boundaries.select(ranks[:-1] + split_indices) - bounds[:-1]
    return pa.StructArray.from_arrays([unit_counts, *offsets], ["n", "first", "second"])
