from __future__ import annotations

import pytest

from matinee.llm.blocks import BLOCK_BYTES


@pytest.fixture
def small_blocks(configure):
    """Lower the block size so that even a small corpus spans many blocks and shards."""
    configure({BLOCK_BYTES: 4000})
