"""Fault injection for interrupting a job at a chosen point."""


def stop_after(monkeypatch, target, name):
    """Patch a function to run normally and then raise a RuntimeError."""
    original = getattr(target, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target, name, call_then_raise)
