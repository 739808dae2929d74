"""Chosen tools against what agents called in logged chats, and against made-up chats."""

import json
import os

import pytest
from marquee.plans import workflows


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_every_message_gets_one_row(spark, scale, request):
    found = workflows.agent_tool_selection(spark, request.getfixturevalue(scale)).collect()
    assert found and len({(r.channel, r.update_id) for r in found}) == len(found)
    assert scale == "odd" or any(r.observed_tool for r in found)
