"""A keyed permutation of digit strings, implemented as a Spark expression.

Uses an alternating Feistel network with digit-wise addition, based on Bellare, Rogaway and Spies, "The FFX
Mode of Operation for Format-Preserving Encryption" (2010). Each position has its own radix, so a format
such as ``[2-9][0-9][0-9]`` is permuted exactly, without cycle walking.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.llm.expressions import let

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher for the given ``key``. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, domain: str, digits: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of ``digits``, each less than its radix. Each ``domain`` uses its own subkey."""
        subkey = hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (FEISTEL_ROUNDS - 1, 0, -1) if self.inverse else (0, FEISTEL_ROUNDS - 1, 1)
        )

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            # The halves are the even and odd positions. The unchanged half determines what is added to the other.
            unchanged_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
            seed = F.concat_ws(
                ":",
                F.lit(subkey),
                round_index,
                bases.cast("string"),
                unchanged_half.cast("string"),
            )

            def shift_digit(digit: Column, i: Column, digest: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat(digest, i), 256), 1, 15), 16, 10
                ).cast("bigint")
                return F.when(
                    (i + round_index) % 2 == 0, F.pmod(digit + sign * offset, bases[i])
                ).otherwise(digit)

            return let(
                F.sha2(seed, 256),
                lambda digest: F.transform(
                    state, lambda digit, i: shift_digit(digit, i, digest)
                ),
            )

        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        initial_state = digits.cast("array<bigint>")
        return let(
            radices,
            lambda bases: F.aggregate(
                rounds,
                initial_state,
                lambda state, round_index: apply_round(state, round_index, bases),
            ),
        )

    def permute_within(
        self, domain: str, values: Column, ranges: list[range]
    ) -> Column:
        """Encrypt or decrypt an array of ``values``, keeping each within its range. Values in no range are unchanged."""

        def encode_value(value: Column) -> Column:
            def make_digit_struct(low: Column, radix: int) -> Column:
                return F.struct(
                    low.alias("low"),
                    (value - low).alias("digit"),
                    F.lit(radix).alias("radix"),
                )

            cases = [
                F.when(
                    value.between(r[0], r[-1]), make_digit_struct(F.lit(r[0]), len(r))
                )
                for r in ranges
            ]
            return F.coalesce(*cases, make_digit_struct(value, 1))

        def permute_and_decode(encoded: Column) -> Column:
            digits = self.permute(domain, encoded["digit"], encoded["radix"])
            return F.zip_with(encoded["low"], digits, lambda low, digit: low + digit)

        return let(F.transform(values, encode_value), permute_and_decode)
