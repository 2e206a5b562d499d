"""Mortality lines made up for tests."""

from rowsift.sources.records import DEATH

_TEXT = {"sex": "F", "marital_status": "W", "injury_at_work": "N", "method_of_disposition": "B", "autopsy": "N",
         "icd10_code": "J18"}


def death_line(**fields) -> str:
    """A valid line with the given fields; all other numbers are 2."""
    unknown = fields.keys() - set(DEATH.columns)
    assert not unknown, unknown
    return ",".join(str(fields.get(name, _TEXT.get(name, 2))) for name in DEATH.columns)
