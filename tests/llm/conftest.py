import pytest

from tests.llm.corpora import write_edge_case_tables


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, data_dirs):
    """Return a function that maps ``typical``, ``odd`` (edge cases) or ``empty`` to that dataset's directory."""
    generated_dirs = {name: tmp_path_factory.mktemp(name) for name in ("odd", "empty")}
    for name, directory in generated_dirs.items():
        write_edge_case_tables(directory, empty=name == "empty")
    return lambda name: str(generated_dirs.get(name) or data_dirs[name])
