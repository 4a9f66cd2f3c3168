"""Fuzzy hashing with the perfect binary Golay code, whose 4096 codewords have 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words that differ in
at most two bits are both within distance 1 of an intermediate word, and so within distance 4 of
that word's codeword. Using all codewords within distance 4 (either one or six) as hash keys
therefore guarantees that the two words share a key.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.session import create_metadata_df

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
_LIST_RADIUS = 4
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _polynomial_remainder(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


_BIT_SYNDROMES = [_polynomial_remainder(1 << bit) for bit in range(WORD_BITS)]


def _syndrome(word: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        mask = sum(
            (syndrome >> check_bit & 1) << bit
            for bit, syndrome in enumerate(_BIT_SYNDROMES)
        )
        return F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check_bit)

    return reduce(add, map(compute_parity, range(_CHECK_BITS)))


def _build_syndrome_table() -> list[tuple[int, int]]:
    """Return the syndrome and index bits of all 10,903 error patterns of up to four bits."""
    return [
        (
            reduce(xor, (_BIT_SYNDROMES[bit] for bit in error_bits), 0),
            sum(1 << bit for bit in error_bits) >> _CHECK_BITS,
        )
        for weight in range(_LIST_RADIUS + 1)
        for error_bits in combinations(range(WORD_BITS), weight)
    ]


def with_nearby_codewords(df: DataFrame, word_col: str, output_col: str) -> DataFrame:
    """Return a row per codeword near the 23-bit ``word_col``, with its index in ``output_col``."""
    corrections = create_metadata_df(
        df.sparkSession, _build_syndrome_table(), "syndrome int, correction bigint"
    )
    codeword_index = F.shiftright(word_col, _CHECK_BITS).bitwiseXOR(F.col("correction"))
    return (
        df.withColumn("syndrome", _syndrome(F.col(word_col)))
        .join(F.broadcast(corrections), "syndrome")
        .select(*df.columns, codeword_index.alias(output_col))
    )
