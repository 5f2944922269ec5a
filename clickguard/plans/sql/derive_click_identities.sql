SELECT ip, app, device, os, channel, 'U' || lpad(list_reduce([0::HUGEINT] || list_transform(range(0, 8), lambda i: ('0x' || substr(sha256(ip::VARCHAR || '|' || device::VARCHAR || '|' || os::VARCHAR), i * 8 + 1, 8))::UBIGINT::HUGEINT), lambda a, b: (a * 4294967296 + b) % 1000000)::VARCHAR, 7, '0') AS user_id, substr(md5(device::VARCHAR || '-' || os::VARCHAR || '-' || app::VARCHAR || '-' || channel::VARCHAR), 1, 16) AS device_fingerprint FROM source_clicks
