import os

from rowsift.__main__ import main


def test_cli_writes_a_result(spark, tiny, tmp_path):
    out = str(tmp_path / "top")
    assert main(["names_top_male", tiny, "--out", out, "--format", "json"]) == 0
    assert any(name.endswith(".json") for name in os.listdir(out))
