import inspect

import pytest

from tests.support import time_at, entry, forecast, hour
from velotide import cli
from velotide.schemas import AVAILABILITY, DOCKS, FORECASTS, GEOCODES, SNAPSHOTS
from velotide.streaming.availability import ENRICHED_READINGS


@pytest.mark.parametrize("function", [*cli.JOBS, *cli.STREAMS, *cli.REPORTS])
def test_every_command_prints_help(function, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert inspect.getdoc(function).split()[0] in capsys.readouterr().out
