"""Registry of functions that compute the expected rows, keyed by query or recipe name."""

EXPECTED = {}
SAMPLES_ONLY = set()


def whole(rows):
    """Register a function that computes expected rows from the full dataset."""
    EXPECTED[rows.__name__] = rows
    return rows


def on_samples(rows):
    """Register a dataset-level function that needs tables absent from generated edge-case data."""
    SAMPLES_ONLY.add(rows.__name__)
    return whole(rows)


def per_subject(rows):
    """Register a function that returns one subject's rows, without the leading key column."""
    EXPECTED[rows.__name__] = lambda data: [
        (r.key, *row) for r in data.subjects for row in rows(r)
    ]
    return rows


def per_patient(row):
    """Register a function that returns one patient's row, without the leading key column."""
    EXPECTED[row.__name__] = lambda data: [(r.key, *row(r)) for r in data.patients]
    return row
