from ladderflow.tasks import kept_between_tasks, run_task


def test_worker_cache_is_cleared_when_task_function_changes():
    load_calls = []

    @kept_between_tasks
    def load_model(name):
        load_calls.append(name)
        return name.upper()

    def label_batches(batches, name):
        return ((load_model(name), batch) for batch in batches)

    assert list(run_task(label_batches, [1, 2], name="model")) == [
        ("MODEL", 1),
        ("MODEL", 2),
    ]
    assert list(run_task(label_batches, [3], name="model")) == [("MODEL", 3)]
    assert load_calls == ["model"]

    assert list(run_task(iter, [4])) == [4]
    assert list(run_task(label_batches, [5], name="model")) == [("MODEL", 5)]
    assert load_calls == ["model", "model"]
