"""Look up every word of every text in a table of vectors, and combine the vectors per text."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from moodwire.functions.text import WORD_DELIMITERS, digest, null_to_empty, words
from moodwire.operators.ragged import Ragged
from moodwire.operators.sizing import fits_broadcast
from moodwire.settings import get_shuffle_partitions

Combine = Callable[[Ragged], Ragged]

_DELIMITERS_TO_SPACES = bytes.maketrans(
    WORD_DELIMITERS.encode(), b" " * len(WORD_DELIMITERS)
)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split a batch of texts on word delimiters. Consecutive delimiters produce empty tokens.

    All delimiters are ASCII, so they can be replaced in the whole batch's UTF-8 buffer at once.
    """
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_DELIMITERS_TO_SPACES)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.split_pattern(normalized, " ")


class Lexicon:
    """A ``(word, vector)`` lookup table with unique words and vectors of length ``width``.

    A lexicon within the broadcast threshold is broadcast and probed one Arrow batch at a time, so
    scoring needs no shuffle. Built-in expressions cannot do that: a map lookup scans all keys, and
    exploded words must be regrouped. A larger lexicon is joined to the words instead.
    """

    def __init__(self, entries: DataFrame, width: int):
        self._entries = entries.filter(col("word") != "").select("word", "vector")
        self._width = width
        self._vector_type = entries.schema["vector"].dataType.simpleString()
        self._shared = None
        if fits_broadcast(self._entries):
            table = self._entries.toArrow()
            vectors = (
                table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            )
            sc = entries.sparkSession.sparkContext
            self._shared = sc.broadcast((table["word"].combine_chunks(), vectors))

    def apply(
        self, df: DataFrame, text_col: Column | str, combine: Combine, output_col: str
    ) -> DataFrame:
        """Combine each row's word vectors into ``output_col``, an array column of the same type.

        ``combine`` receives the vectors of each row's in-vocabulary words, in text order, and
        returns one numeric sequence per row.
        """
        if self._shared is None:
            return self._by_join(df, words(text_col), combine, output_col)
        broadcast_lexicon = self._shared

        @arrow_udf(self._vector_type)
        def look_up(texts: pa.Array) -> pa.Array:
            vocabulary, vectors = broadcast_lexicon.value
            tokens = _split_words(texts)
            indices = (
                pc.index_in(tokens.flatten(), value_set=vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            is_known = indices >= 0
            lengths = Ragged(
                is_known.astype(np.int64), tokens.value_lengths().to_numpy()
            ).sums()
            return combine(Ragged(vectors[indices[is_known]], lengths)).to_arrow()

        return df.withColumn(output_col, look_up(lower(null_to_empty(text_col))))

    def add_up(
        self,
        df: DataFrame,
        text_col: Column | str,
        initial: Sequence[float],
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col`` with the sum of ``initial`` and all in-vocabulary word vectors."""
        return self.apply(
            df,
            text_col,
            lambda vectors: Ragged.from_matrix(vectors.sums() + initial),
            output_col,
        )

    def _by_join(
        self, df: DataFrame, tokens: Column, combine: Combine, output_col: str
    ) -> DataFrame:
        """Score the deduplicated texts and join the results back to ``df``.

        Hot texts are salted by the row's scalar columns; adaptive execution handles skewed words.
        """
        width = self._width

        @arrow_udf(self._vector_type)
        def combine_vectors(matches: pa.Array) -> pa.Array:
            vectors = matches.flatten().flatten().to_numpy().reshape(-1, width)
            return combine(
                Ragged(vectors, matches.value_lengths().to_numpy())
            ).to_arrow()

        scalar_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(
            xxhash64(*scalar_cols), lit(get_shuffle_partitions(df.sparkSession) * 4)
        )
        text_key = digest(concat_ws(" ", salt.cast("string"), tokens))
        hit = when(col("vector").isNotNull(), struct("place", "vector"))
        results = (
            df.select(text_key.alias("_text"), tokens.alias("words"))
            .dropDuplicates(["_text"])
            .select("_text", posexplode_outer("words").alias("place", "word"))
            .join(self._entries.hint("merge"), "word", "left")
            .groupBy("_text")
            .agg(sort_array(collect_list(hit)).alias("hits"))
            .select("_text", combine_vectors("hits.vector").alias(output_col))
        )
        joined = df.withColumn("_text", text_key).join(results.hint("merge"), "_text")
        return joined.drop("_text")
