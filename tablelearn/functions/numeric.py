"""Validation and arithmetic for scalars and for vectors stored as ARRAY<DOUBLE>."""

from collections.abc import Iterable

_NOT_FINITE = "array(double('NaN'), double('Infinity'), double('-Infinity'))"


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. Never evaluates to null."""
    return f"({value} IS NOT NULL AND abs({value}) < double('Infinity'))"


def all_finite(vector: str) -> str:
    """Check that the vector is non-null and all elements are finite. Never evaluates to null."""
    # arrays_overlap returns null, not false, when an element is null.
    return f"(arrays_overlap({vector}, {_NOT_FINITE}) <=> false)"


def vector_elements(vector: str, size: int) -> list[str]:
    """Return one expression per vector element."""
    return [f"{vector}[{index}]" for index in range(size)]


def dot(left: Iterable[str], right: Iterable[str]) -> str:
    """Return the dot product, summed in a fixed order so equal inputs give identical results."""
    return (
        "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)) + ")"
    )


def floor_index(sorted_array: str, value: str) -> str:
    """Binary search for the index of the last element <= ``value``, or -1 if there is none."""
    powers = f"sequence(int(log2(greatest(size({sorted_array}), 1) + 0.5)), 0, -1)"
    candidate = "_found + shiftleft(1, _power)"
    step = f"(_found, _power) -> if(get({sorted_array}, {candidate}) <= {value}, {candidate}, _found)"
    return f"aggregate({powers}, -1, {step})"


def sigmoid(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"
