"""A keyed permutation of short mixed-radix symbol arrays, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.rows import let

_ROUNDS = 10
_HEX_DIGITS_PER_SYMBOL = 4


def permute(
    symbols: Column,
    radices: Column,
    tweak: Column | None = None,
    *,
    key: str,
    reverse: bool = False,
) -> Column:
    """Apply a keyed bijection to up to 64 integer ``symbols``, each below its radix. ``reverse`` applies the inverse.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds a pad to one half.
    The pad is the SHA-512 of the key, the radices, the tweak, the round number and the other half.
    """
    rounds = list(range(_ROUNDS))[:: -1 if reverse else 1]

    def apply_rounds(moduli: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            other_half = F.filter(state, lambda _, i: i % 2 != round_num % 2)
            seed = F.concat_ws(
                "|",
                F.lit(key),
                moduli.cast("string"),
                F.lit(tweak),
                round_num,
                other_half.cast("string"),
            )

            def shift_symbol(pad: Column, symbol: Column, i: Column) -> Column:
                digits = F.substring(
                    pad,
                    F.shiftright(i, 1) * _HEX_DIGITS_PER_SYMBOL + 1,
                    _HEX_DIGITS_PER_SYMBOL,
                )
                offset = F.conv(digits, 16, 10).cast("int") * (-1 if reverse else 1)
                return F.when(
                    i % 2 == round_num % 2, F.pmod(symbol + offset, moduli[i])
                ).otherwise(symbol)

            return let(
                F.sha2(seed, 512),
                lambda pad: F.transform(state, lambda x, i: shift_symbol(pad, x, i)),
            )

        return F.aggregate(F.lit(rounds), symbols, apply_round)

    return let(radices, apply_rounds)
