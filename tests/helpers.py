import decimal
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def rows(rs):
    """Rows normalized and sorted for comparison (floats compared by ``same``)."""
    return sorted((tuple(norm(x) for x in r) for r in rs), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(got, want):
    """Equal row lists, floats within a relative 1e-9."""
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))
