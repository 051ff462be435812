"""Test that the README examples run as written."""

import re
from pathlib import Path

README = Path(__file__).resolve().parents[1] / "README.md"


def test_examples_run(spark, data_dirs, tmp_path, capsys):
    examples = re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    )
    exec(
        "\n".join(examples),
        {"spark": spark, "data_dir": data_dirs["small"], "output": tmp_path},
    )
    stdout = capsys.readouterr().out
    assert all(column in stdout for column in ("rmse", "top_rating", "window_start"))
