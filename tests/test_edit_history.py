"""Edit history of a few revisions written out by hand."""

from __future__ import annotations

import json

from vaxgrid.plans.edit_history import client_edit_history
from vaxgrid.sources.documents import parse_documents


def test_changes_between_revisions(spark):
    def client(seq: int, version: object, **fields: object) -> tuple[int, str]:
        return seq, json.dumps({"_id": "a", "type": "Client", "serverVersion": version, **fields})

    rows = [client(9, None, firstName="Ama", gender="F"), client(1, 10, firstName="ama ", gender="F"), client(2, 9, firstName="Ama", gender="F"),
            client(3, 200, firstName="wrong"), client(4, 200, firstName="", gender="F"), client(5, 200, firstName="", gender="F"),
            client(6, 300, gender="F", attributes={"Home_Facility": "12"}), (7, '{"_id":"a","type":"client","serverVersion":250}'),
            (8, '{"_id":"a","type":"Client","serverVersion":250} junk'), (10, '{"type":"Client","serverVersion":1}')]
    found = client_edit_history(parse_documents(spark.createDataFrame(rows, "seq long, doc string"))).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (10, "first_name", "Ama", "ama "), (200, "first_name", "ama ", ""), (300, "first_name", "", None), (300, "home_facility", None, "12")]
