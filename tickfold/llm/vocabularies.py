"""Resolve paths to the vocabulary files of public tokenizers."""

import os


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`.

    Only the driver reads these files. It sends the required data to the executors.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
