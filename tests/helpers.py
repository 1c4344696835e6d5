import math


def norm(value, places=6):
    """Comparable form of a result cell: floats rounded, NaN as a token."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def rows_of(rows, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=repr)
