"""A storage folder is divided into numbered generations, each with a full set of tables.

A full refresh starts a new generation. This atomically resets Bronze and its checkpoints, while
the old Silver and Gold tables stay readable until they are replaced.
"""

from tillbook.sources.folders import Folder

_PREFIX = "generation-"


def list_generations(storage: Folder) -> list[Folder]:
    """List the existing generations, newest first."""
    return [
        _generation_folder(storage, number)
        for number in sorted(_generation_numbers(storage), reverse=True)
    ]


def current_generation(storage: Folder) -> Folder:
    """Return the latest generation, which updates write to."""
    if generations := list_generations(storage):
        return generations[0]
    raise FileNotFoundError(f"nothing has been ingested into {storage.path}")


def start_generation(storage: Folder) -> Folder:
    """Create an empty generation and make it the current one."""
    folder = _generation_folder(
        storage, max(_generation_numbers(storage), default=0) + 1
    )
    folder.create()
    return folder


def _generation_numbers(storage: Folder) -> list[int]:
    return [
        int(name.removeprefix(_PREFIX))
        for name in storage.names()
        if name.startswith(_PREFIX)
    ]


def _generation_folder(storage: Folder, number: int) -> Folder:
    return storage / f"{_PREFIX}{number:04d}"
