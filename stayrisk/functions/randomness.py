"""Deterministic pseudo-random values derived from a seed, a salt and a row's key.

Values are stable across partitioning, row order and task retries. Different salts give independent values.
"""

from stayrisk.functions.sql import literal


def random_bits(seed: int, salt: str, *keys: str) -> str:
    """Hash the keys to 64 uniform bits. The hash is one-to-one for a single bigint key, so such keys never collide."""
    return f"xxhash64({seed}L, {literal(salt)}, {', '.join(keys)})"


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, *keys)}, 11) / {literal(2.0**53)})"


def random_below(bound: int | str, seed: int, salt: str, *keys: str) -> str:
    """Return a pseudo-random integer from 0 to ``bound - 1``."""
    return f"pmod({random_bits(seed, salt, *keys)}, {bound})"
