from __future__ import annotations

import pytest

from firmweave.llm.__main__ import COMMANDS, main
from tests.support import get_test_data_dir

INPUTS = {"extract-text": "pages", "format-chats": "conversations"}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_transformed_output(spark, tmp_path, command):
    data_dir = get_test_data_dir("sf0.001")
    input_path = f"{data_dir}/{INPUTS.get(command, 'documents')}.parquet"
    output_path = str(tmp_path / "output")
    main([command, input_path, output_path, "--data", data_dir])
    before, after = (
        sorted(map(str, spark.read.parquet(path).collect()))
        for path in (input_path, output_path)
    )
    assert after and after != before
