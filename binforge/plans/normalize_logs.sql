SELECT run_id, line_no, regexp_replace(job, '^build-popular-package-(.*)-$', '\1') AS job, step, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      timestamp_and_message, '^[^ ]* ', ''),
      '^error: failed to run custom build command for `(.*) v.*`$', 'error: failed to run custom build command for `\1 <snipped version>`'),
      '^error: could not compile `.*` \(bin .*\) due to .* previous error', '<ignore: \0>'),
      '^error: failed to compile `.*`, intermediate artifacts can be found at.*', '<ignore: \0>'),
      '^warning: build failed, waiting for other jobs to finish...', '<ignore: \0>') AS message FROM build_logs
