"""Where the tests find their tables: under the folder that TEST_DATA_DIR names."""

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
