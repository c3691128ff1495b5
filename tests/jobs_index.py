"""All runnable jobs of the library by name, for parametrised tests."""

import inspect

from pyspark.sql import DataFrame

from tagmart import jobs as jobs_pkg


def all_jobs():
    import importlib
    import pkgutil
    out = {}
    for mod in pkgutil.iter_modules(jobs_pkg.__path__):
        if mod.name in ("inputs", "sql"):
            continue
        module = importlib.import_module(f"tagmart.jobs.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                params = list(sig.parameters)
                returns = sig.return_annotation
                if params[:2] == ["spark", "source_dir"] and returns in ("DataFrame", DataFrame):
                    out[name] = fn
    return out
