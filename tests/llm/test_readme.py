"""Test that the examples in the subpackage's README run as written."""

import re
from pathlib import Path

from halfstar import llm


def test_examples_run(spark, corpus_dir, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec("\n".join(examples), {"spark": spark, "data_dir": corpus_dir})
    output = capsys.readouterr().out
    assert all(column in output for column in ("url", "spans", "guess", "doc_ids"))
