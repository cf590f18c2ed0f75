"""Short stories of changes on single keys, each with the row that must remain.

The stories are made up for this test around a small shelf of library books: a
key is a shelf mark, its note is where the book is.  ``put`` is an insert,
``move`` an update with both images, ``drop`` a delete.
"""

from decimal import Decimal

import pytest

from changetide.operators.apply import apply_changes
from changetide.spec import ChangeSpec
from helpers import CHANGE_SCHEMA, PAYLOAD_SCHEMA

SPEC = ChangeSpec(keys=("k1", "k2"), offset="lsn", sequence="seq", operation="op",
                  metadata=("lsn", "seq", "op"))

# name -> (where the book is before, [(transaction, statement, change, place)], where it is afterwards)
STORIES = {
    "lent once": ("shelf", [(3, 1, "move", "lent")], "lent"),
    "lent and back": ("shelf", [(3, 2, "move", "lent"), (9, 1, "move", "shelf")], "shelf"),
    "never touched": ("shelf", [], "shelf"),
    "bought": (None, [(4, 1, "put", "new arrivals")], "new arrivals"),
    "bought and sold": (None, [(4, 2, "put", "desk"), (8, 1, "drop", None)], None),
    "sold": ("cellar", [(5, 1, "drop", None)], None),
    "sold and bought back": ("cellar", [(5, 2, "drop", None), (7, 1, "put", "repair")], "repair"),
    "moved without a record of its purchase": (None, [(6, 1, "move", "window")], "window"),
    "bought though it was there": ("attic", [(6, 2, "put", "hall")], "hall"),
    "sold though it was not there": (None, [(6, 3, "drop", None)], None),
    "moved twice in one transaction": ("shelf", [(10, 8, "move", "van"), (10, 7, "move", "lift")], "van"),
    "dropped and put in one transaction": ("shelf", [(11, 2, "put", "box"), (11, 1, "drop", None)], "box"),
    "put and dropped in one transaction": (None, [(12, 1, "put", "box"), (12, 2, "drop", None)], None),
    "told in the wrong order": ("shelf", [(14, 1, "drop", None), (13, 1, "move", "lent")], None),
    "place forgotten": ("shelf", [(15, 1, "move", None)], None),
}
CODES = {"drop": [1], "put": [2], "move": [3, 4]}
#: Its row remains, with no place.
PLACE_IS_NULL = "place forgotten"


def told():
    """All changes, one story after the other."""
    for mark, (_, story, _) in enumerate(STORIES.values()):
        for transaction, statement, change, place in story:
            for code in CODES[change]:
                note = "an old image" if code in (1, 3) else place
                yield transaction.to_bytes(10, "big"), statement.to_bytes(10, "big"), code, mark, "book", Decimal(code), note


@pytest.mark.parametrize("per_batch", [100, 4])
def test_every_story_ends_as_told(spark, per_batch):
    shelf = [(mark, "book", Decimal(0), place) for mark, (place, *_) in enumerate(STORIES.values()) if place]
    table = spark.createDataFrame([*shelf, (0, "map", Decimal(0), "differs in one key column")], PAYLOAD_SCHEMA)
    changes = list(told())
    for first in range(0, 16, per_batch):
        batch = [c for c in changes if first <= int.from_bytes(c[0], "big") < first + per_batch]
        for _ in range(2):  # a batch that comes twice changes nothing
            rows = apply_changes(table, spark.createDataFrame(batch, CHANGE_SCHEMA), SPEC).collect()
            table = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    found = {(r.k1, r.k2): r.note for r in table.collect()}
    want = {(mark, "book"): end for mark, (name, (_, _, end)) in enumerate(STORIES.items()) if end or name == PLACE_IS_NULL}
    assert found == want | {(0, "map"): "differs in one key column"}
