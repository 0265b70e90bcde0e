"""Where the sample tables are."""

import os

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
DATA = os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(DATA, name)
